-- Creations directly followed by a pay within five seconds, and creations that time out.
WITH o AS (SELECT DISTINCT * FROM order_events),
n AS (SELECT *, lead(seq) OVER w AS x_seq, lead(ts) OVER w AS x_ts, lead(event_type) OVER w AS x_type,
             lead(tx_id) OVER w AS x_tx
      FROM o WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, 'paid' AS status, seq AS create_seq, x_seq AS pay_seq, x_tx AS tx_id, x_ts AS event_ts
FROM n WHERE event_type = 'create' AND x_type = 'pay' AND x_ts - ts < INTERVAL 5 SECOND
UNION ALL
SELECT order_id, 'timeout', seq, NULL, NULL, ts + INTERVAL 5 SECOND
FROM n WHERE event_type = 'create' AND (x_ts IS NULL OR x_ts - ts >= INTERVAL 5 SECOND)
