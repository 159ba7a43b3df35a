-- Every reading as (seq, sensor_id).
SELECT seq, sensor_id FROM sensor_readings
