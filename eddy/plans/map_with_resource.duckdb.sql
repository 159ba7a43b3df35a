-- Every reading with one added to its temperature.
SELECT seq, sensor_id, temperature + 1.0 AS temperature_plus_one FROM sensor_readings
