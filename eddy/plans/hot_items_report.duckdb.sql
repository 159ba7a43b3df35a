-- One leaderboard text per sliding-window end, top three items in rank order.
WITH r AS (SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE ts IS NOT NULL),
c AS (
  SELECT make_timestamp((epoch_us(ts) // 300000000 + 1 + i) * 300000000) AS window_end,
         item_id, count(*) AS item_count
  FROM r, range(0, 12) t(i)
  GROUP BY 1, 2),
k AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY item_count DESC, item_id) AS rank
  FROM c) WHERE rank <= 3)
SELECT window_end,
       string_agg(format('{}. item {}: {}', rank, item_id, item_count), chr(10) ORDER BY rank) AS report
FROM k GROUP BY window_end
