-- Distinct page-viewing users per one-hour tumbling window.
SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior
WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
