-- Window firings with five seconds of delay and five seconds of allowed lateness.
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT proc_ts, max(ts) AS m FROM r GROUP BY proc_ts),
p AS (SELECT proc_ts, max(m) OVER (ORDER BY proc_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM d),
x AS (SELECT r.*, epoch_us(p.mx) AS mu, epoch_us(r.ts) // 5000000 * 5000000 AS ws FROM r JOIN p USING (proc_ts)),
c AS (SELECT *, CASE WHEN mu IS NULL OR mu < ws + 10000000 THEN 'on_time'
                          WHEN mu < ws + 15000000 THEN 'correction' ELSE 'dropped' END AS status FROM x),
a AS (SELECT sensor_id, ws, count(*) FILTER (WHERE status = 'on_time') AS n_on,
             count(*) FILTER (WHERE status = 'correction') AS n_corr FROM c GROUP BY 1, 2),
k AS (SELECT c.sensor_id, c.ws, row_number() OVER (PARTITION BY c.sensor_id, c.ws ORDER BY proc_ts, seq) AS kth
      FROM c WHERE status = 'correction'),
f AS (SELECT sensor_id, ws, 1 AS firing_no, n_on AS row_count FROM a WHERE n_on > 0
      UNION ALL
      SELECT k.sensor_id, k.ws, k.kth + CASE WHEN a.n_on > 0 THEN 1 ELSE 0 END, a.n_on + k.kth
      FROM k JOIN a USING (sensor_id, ws))
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       firing_no, row_count FROM f
