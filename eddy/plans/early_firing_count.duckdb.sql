-- Running count of each five-second window at every whole second, then final.
WITH r AS (SELECT DISTINCT seq, sensor_id, epoch_us(ts) AS us FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
x AS (SELECT *, us // 5000000 * 5000000 AS ws FROM r),
w AS (SELECT sensor_id, ws, min(us) AS e FROM x GROUP BY 1, 2),
t AS (SELECT sensor_id, ws, unnest(generate_series((e // 1000000 + 1) * 1000000, ws + 5000000, 1000000)) AS tick
      FROM w)
SELECT t.sensor_id, make_timestamp(t.ws) AS window_start, make_timestamp(t.tick) AS tick,
       count(x.seq) AS row_count, t.tick = t.ws + 5000000 AS is_final
FROM t LEFT JOIN x ON x.sensor_id = t.sensor_id AND x.ws = t.ws AND x.us < t.tick
GROUP BY t.sensor_id, t.ws, t.tick
