-- Final total amount per channel once every salted report has fired.
SELECT channel, sum(amount_cents) AS total_cents FROM (SELECT DISTINCT * FROM payment_receipts) GROUP BY channel
