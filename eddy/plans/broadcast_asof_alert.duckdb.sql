-- Readings above 100 while the latest smoke level at or before them is HIGH.
WITH r AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL),
l AS (SELECT DISTINCT * FROM smoke_levels),
u AS (SELECT ts, 0 AS rk, seq, level, NULL::VARCHAR AS sensor_id, NULL::DOUBLE AS temperature FROM l
      UNION ALL
      SELECT ts, 1, seq, NULL, sensor_id, temperature FROM r),
k AS (SELECT *, last_value(level IGNORE NULLS) OVER (ORDER BY ts, rk, seq ROWS UNBOUNDED PRECEDING) AS lv FROM u)
SELECT seq, sensor_id, temperature, ts FROM k
WHERE rk = 1 AND temperature > 100.0 AND coalesce(lv, 'LOW') = 'HIGH'
