-- Statistics per sensor and five seconds of the readings that came before the window had been closed for five seconds.
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY proc_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen,
 time_bucket(INTERVAL 5 SECOND, ts) AS a FROM r)
SELECT sensor_id, a AS window_start, a + INTERVAL 5 SECOND AS window_end, count(*) AS reading_count,
 min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM m WHERE seen IS NULL OR seen < a + INTERVAL 10 SECOND GROUP BY sensor_id, a
