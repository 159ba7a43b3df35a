-- Latest temperature per sensor by (ts, seq).
SELECT sensor_id AS id, arg_max(temperature, (epoch_us(ts), seq)) AS temp
FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
GROUP BY sensor_id
