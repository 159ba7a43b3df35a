-- Three adjacent failed logins of a user within five seconds.
WITH l AS (SELECT DISTINCT * FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3, lead(ip, 1) OVER w AS ip2,
             lead(ip, 2) OVER w AS ip3, lead(ts, 2) OVER w AS t3,
             lead(event_type, 1) OVER w AS e2, lead(event_type, 2) OVER w AS e3
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, s2 AS second_seq, s3 AS third_seq, ip AS ip1, ip2, ip3,
       ts AS first_ts, t3 AS last_ts
FROM n WHERE event_type = 'fail' AND e2 = 'fail' AND e3 = 'fail' AND t3 - ts < INTERVAL 5 SECOND
