-- Distinct page-viewing users per hour, a page view counting only while the
-- highest event time among records with smaller seq is below the hour's end.
WITH r AS (SELECT DISTINCT seq, user_id, behavior, ts FROM user_behavior WHERE ts IS NOT NULL),
m AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r)
SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM m
WHERE behavior = 'pv' AND user_id IS NOT NULL
  AND (mx IS NULL OR mx < (epoch_us(ts) // 3600000000 + 1) * 3600000000)
GROUP BY 1, 2
