-- Each reading flagged late when its event time is below the watermark it met.
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT proc_ts, max(ts) AS m FROM r GROUP BY proc_ts),
p AS (SELECT proc_ts, max(m) OVER (ORDER BY proc_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM d),
x AS (SELECT r.*, epoch_us(p.mx) AS mu, epoch_us(r.ts) // 5000000 * 5000000 AS ws FROM r JOIN p USING (proc_ts))
SELECT seq, sensor_id, ts, proc_ts, coalesce(epoch_us(ts) < mu - 1000, false) AS is_late FROM x
