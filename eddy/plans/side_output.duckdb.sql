-- Notices for readings below 65.0.
SELECT seq, sensor_id, temperature, ts FROM sensor_readings WHERE temperature < 65.0
