-- Running total per channel with the channel's first transaction id.
WITH r AS (SELECT DISTINCT * FROM payment_receipts)
SELECT seq, channel, sum(amount_cents) OVER w AS total_cents, first_value(tx_id) OVER w AS first_tx_id
FROM r WINDOW w AS (PARTITION BY channel ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
