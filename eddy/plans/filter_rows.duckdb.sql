-- Readings of sensor_1.
SELECT * FROM sensor_readings WHERE sensor_id = 'sensor_1'
