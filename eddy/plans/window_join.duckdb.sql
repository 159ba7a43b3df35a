-- Payments and receipts of one transaction in the same five-second window.
WITH p AS (SELECT DISTINCT * FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL),
r AS (SELECT DISTINCT * FROM payment_receipts)
SELECT p.tx_id, make_timestamp(epoch_us(p.ts) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(p.ts) // 5000000 + 1) * 5000000) AS window_end,
       p.seq AS pay_seq, r.seq AS receipt_seq
FROM p JOIN r ON p.tx_id = r.tx_id AND epoch_us(p.ts) // 5000000 = epoch_us(r.ts) // 5000000
