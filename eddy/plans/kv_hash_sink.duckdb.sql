-- Hash 'event': latest temperature per sensor as shortest decimal text.
SELECT 'event' AS hash, sensor_id AS field,
       CAST(arg_max(temperature, (epoch_us(ts), seq)) AS VARCHAR) AS value
FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
GROUP BY sensor_id
