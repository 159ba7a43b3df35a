-- Order creations paired with receipts for the order 0 to 20 minutes later.
WITH o AS (SELECT DISTINCT * FROM order_events WHERE event_type = 'create'),
r AS (SELECT DISTINCT * FROM payment_receipts)
SELECT o.order_id, o.seq AS create_seq, o.ts AS create_ts, r.seq AS receipt_seq, r.tx_id, r.ts AS receipt_ts
FROM o JOIN r ON o.order_id = r.order_id AND r.ts BETWEEN o.ts AND o.ts + INTERVAL 20 MINUTE
