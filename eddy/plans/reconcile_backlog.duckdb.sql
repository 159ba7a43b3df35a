-- Records of each side without a partner before the end of each minute.
WITH p AS (SELECT DISTINCT seq, tx_id, ts FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL),
r AS (SELECT DISTINCT seq, tx_id, ts FROM payment_receipts),
m AS (SELECT DISTINCT date_trunc('minute', ts) AS a, a + INTERVAL 1 MINUTE AS z FROM (SELECT ts FROM p UNION ALL SELECT ts FROM r)),
w AS (SELECT 'p' AS side, ts, (SELECT min(r.ts) FROM r WHERE r.tx_id = p.tx_id) AS other FROM p
 UNION ALL SELECT 'r', ts, (SELECT min(p.ts) FROM p WHERE p.tx_id = r.tx_id) FROM r)
SELECT a AS minute_start, z AS minute_end,
 count(*) FILTER (side = 'p' AND open) AS waiting_payments, count(*) FILTER (side = 'r' AND open) AS waiting_receipts,
 count(*) FILTER (side = 'p' AND open AND ts + INTERVAL 5 SECOND < z) AS overdue_payments,
 count(*) FILTER (side = 'r' AND open AND ts + INTERVAL 5 SECOND < z) AS overdue_receipts
FROM (SELECT *, other IS NULL OR other >= z AS open FROM m JOIN w ON ts < z) GROUP BY a, z
