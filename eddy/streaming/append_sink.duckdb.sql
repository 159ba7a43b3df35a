-- Every delivered reading, unchanged.
SELECT * FROM sensor_readings
