-- Total amount per channel.
SELECT channel, sum(amount_cents) AS total_cents FROM (SELECT DISTINCT * FROM payment_receipts) GROUP BY channel
