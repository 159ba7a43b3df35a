-- Top three items per sliding hour, a record counting only in windows whose
-- end is above the highest event time among records with smaller seq.
WITH r AS (SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE ts IS NOT NULL),
m AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r),
c AS (SELECT (epoch_us(ts) // 300000000 + 1 + i) * 300000000 AS e, item_id FROM m, range(0, 12) t(i)
      WHERE mx IS NULL OR mx < (epoch_us(ts) // 300000000 + 1 + i) * 300000000),
k AS (SELECT make_timestamp(e) AS window_end, item_id, count(*) AS item_count FROM c GROUP BY 1, 2)
SELECT window_end, item_id, item_count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY item_count DESC, item_id) AS rank FROM k)
WHERE rank <= 3
