-- Top three items per sliding one-hour window (slide five minutes).
WITH r AS (SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE ts IS NOT NULL),
c AS (
  SELECT make_timestamp((epoch_us(ts) // 300000000 + 1 + i) * 300000000) AS window_end,
         item_id, count(*) AS item_count
  FROM r, range(0, 12) t(i)
  GROUP BY 1, 2)
SELECT window_end, item_id, item_count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY item_count DESC, item_id) AS rank
  FROM c) WHERE rank <= 3
