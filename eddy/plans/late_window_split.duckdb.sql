-- On-time readings per sensor and five-second window (late once the window had closed).
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT proc_ts, max(ts) AS m FROM r GROUP BY proc_ts),
p AS (SELECT proc_ts, max(m) OVER (ORDER BY proc_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM d),
x AS (SELECT r.*, epoch_us(p.mx) AS mu, epoch_us(r.ts) // 5000000 * 5000000 AS ws FROM r JOIN p USING (proc_ts))
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*) AS reading_count
FROM x WHERE mu IS NULL OR mu < ws + 5000000 GROUP BY 1, 2, 3
