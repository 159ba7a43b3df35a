-- Readings renamed to (id, temp, ts).
SELECT sensor_id AS id, temperature AS temp, ts FROM sensor_readings
