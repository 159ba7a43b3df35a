-- One row per distinct record.
SELECT DISTINCT * FROM sensor_readings
