-- Records per item per hopping-window end (size one hour, slide five minutes).
WITH r AS (SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE ts IS NOT NULL)
SELECT item_id, count(*) AS item_count,
       make_timestamp((epoch_us(ts) // 300000000 + 1 + i) * 300000000) AS window_end
FROM r, range(0, 12) t(i)
GROUP BY 1, 3
