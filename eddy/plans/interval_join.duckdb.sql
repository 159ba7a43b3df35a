-- Page views paired with the same user's cart additions within ten minutes either way.
WITH r AS (SELECT DISTINCT * FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT p.user_id, p.seq AS pv_seq, p.item_id AS pv_item_id, p.ts AS pv_ts,
       c.seq AS cart_seq, c.item_id AS cart_item_id, c.ts AS cart_ts
FROM r p JOIN r c ON p.user_id = c.user_id
 AND c.ts BETWEEN p.ts - INTERVAL 10 MINUTE AND p.ts + INTERVAL 10 MINUTE
WHERE p.behavior = 'pv' AND c.behavior = 'cart'
