-- Readings beyond five seconds of delay and five of allowed lateness, per sensor and hour.
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
x AS (SELECT a.sensor_id, epoch_us(a.ts) AS t, epoch_us(a.ts) // 5000000 * 5000000 + 5000000 AS e,
             (SELECT max(epoch_us(b.ts)) FROM r b WHERE b.proc_ts < a.proc_ts) AS m FROM r a)
SELECT sensor_id, make_timestamp(t // 3600000000 * 3600000000) AS hour_start, count(*) AS dropped_count,
       max(m - e - 5000000) AS needed_lateness_us
FROM x WHERE m >= e + 10000000 GROUP BY 1, 2
