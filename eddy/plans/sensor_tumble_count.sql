-- Readings per sensor over five-second event-time tumbling windows with an
-- ascending watermark: a reading is dropped once the highest event time
-- seen before its arrival (max_seen_ts) has reached its window end.
SELECT sensor_id,
       count(*) AS reading_count,
       w.end AS window_end
FROM (
  SELECT sensor_id, max_seen_ts, window(ts, '5 seconds') AS w
  FROM {view}
) framed
WHERE max_seen_ts IS NULL OR max_seen_ts < w.end
GROUP BY sensor_id, w.end
