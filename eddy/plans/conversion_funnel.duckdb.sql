-- Users per item who viewed it, then put it in the cart, then bought it.
WITH e AS (SELECT * FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT item_id, user_id, min(ts) AS t FROM e WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.item_id, v.user_id, min(ts) AS t FROM v JOIN e USING (item_id, user_id) WHERE behavior = 'cart' AND ts >= t GROUP BY ALL),
b AS (SELECT c.item_id, c.user_id, min(ts) AS t FROM c JOIN e USING (item_id, user_id) WHERE behavior = 'buy' AND ts >= t GROUP BY ALL)
SELECT v.item_id, count(*) AS viewers, count(c.t) AS carters, count(b.t) AS buyers
FROM v LEFT JOIN c ON v.item_id = c.item_id AND v.user_id = c.user_id LEFT JOIN b ON v.item_id = b.item_id AND v.user_id = b.user_id
GROUP BY v.item_id
