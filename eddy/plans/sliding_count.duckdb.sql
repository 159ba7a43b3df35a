-- Records per item in each one-hour window sliding by five minutes.
WITH r AS (SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE ts IS NOT NULL)
SELECT item_id,
       make_timestamp((epoch_us(ts) // 300000000 - 11 + i) * 300000000) AS window_start,
       make_timestamp((epoch_us(ts) // 300000000 + 1 + i) * 300000000) AS window_end,
       count(*) AS item_count
FROM r, range(0, 12) t(i)
GROUP BY 1, 2, 3
