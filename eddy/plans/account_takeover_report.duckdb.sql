-- Successful logins right after three failures, with the orders and money that followed.
WITH l AS (SELECT DISTINCT * FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, lag(event_type, 1) OVER w AS e1, lag(event_type, 2) OVER w AS e2, lag(event_type, 3) OVER w AS e3, lag(ts, 3) OVER w AS t3
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
b AS (SELECT user_id, seq AS breach_seq, ts AS breach_ts, ip FROM n
      WHERE event_type = 'success' AND e1 = 'fail' AND e2 = 'fail' AND e3 = 'fail' AND ts - t3 < INTERVAL 5 SECOND),
r AS (SELECT order_id, sum(amount_cents) AS cents FROM (SELECT DISTINCT * FROM payment_receipts) GROUP BY order_id),
o AS (SELECT DISTINCT breach_seq, order_id FROM b JOIN order_events e
      ON e.user_id = b.user_id AND event_type = 'create' AND e.ts BETWEEN breach_ts AND breach_ts + INTERVAL 20 MINUTE)
SELECT user_id, breach_seq, breach_ts, ip, count(o.order_id) AS order_count, CAST(coalesce(sum(cents), 0) AS BIGINT) AS received_cents
FROM b LEFT JOIN o USING (breach_seq) LEFT JOIN r USING (order_id)
GROUP BY ALL
