-- Each report follows the receipt that armed its timer by ten seconds; the next receipt after it arms the next.
WITH RECURSIVE r AS MATERIALIZED (SELECT DISTINCT seq, channel, (seq // 100 % 4)::int AS salt, ts, amount_cents FROM payment_receipts),
t AS (SELECT channel, salt, min(ts) + INTERVAL 10 SECOND AS at FROM r GROUP BY channel, salt
 UNION ALL SELECT t.channel, t.salt, min(r.ts) + INTERVAL 10 SECOND FROM t JOIN r ON r.channel IS NOT DISTINCT FROM t.channel AND r.salt = t.salt AND r.ts > t.at GROUP BY t.channel, t.salt)
SELECT t.channel, t.salt, t.at AS report_ts, sum(amount_cents)::bigint AS cumulative_cents
FROM t JOIN r ON r.channel IS NOT DISTINCT FROM t.channel AND r.salt = t.salt AND r.ts <= t.at GROUP BY ALL
