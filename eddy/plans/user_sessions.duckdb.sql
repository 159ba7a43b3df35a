-- Visits of each user, parted by more than 30 minutes without a record.
WITH e AS (SELECT DISTINCT * FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > INTERVAL 30 MINUTE, TRUE) AS starts FROM e),
n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY user_id ORDER BY ts, seq) AS session FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS record_count, count(DISTINCT item_id) AS item_count,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM n GROUP BY user_id, session
