-- Changelog of each sensor's running mean: withdraw the previous mean, add the new one.
WITH r AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL),
a AS (SELECT sensor_id, seq,
             row_number() OVER w AS n,
             avg(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)),
p AS (SELECT *, lag(cur) OVER (PARTITION BY sensor_id ORDER BY n) AS prev FROM a)
SELECT sensor_id, seq, CASE WHEN n = 1 THEN 1 ELSE 2 * n - 1 END AS change_no, true AS is_add,
       cur AS avg_temperature FROM p
UNION ALL
SELECT sensor_id, seq, 2 * n - 2, false, prev FROM p WHERE n > 1
