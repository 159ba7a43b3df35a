-- Highest temperature so far and first time per sensor, for every reading.
WITH r AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)
SELECT seq, sensor_id, max(temperature) OVER w AS max_temperature, first_value(ts) OVER w AS first_ts
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
