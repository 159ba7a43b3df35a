-- Mean temperature per sensor over ten-second tumbling windows of arrival
-- time, with the window bounds.
SELECT sensor_id,
       avg(temperature) AS avg_temperature,
       window.start AS window_start,
       window.end AS window_end
FROM {view}
GROUP BY sensor_id, window(proc_ts, '10 seconds')
