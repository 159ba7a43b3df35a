-- Per-key counts in five-second windows, dropping lines whose window closed five seconds before.
WITH p AS (SELECT seq, string_split(value, ' ') AS f FROM topic_records WHERE topic = 'sensor-lines'),
v AS (SELECT seq, f[1] AS sensor_id, make_timestamp(f[2]::BIGINT * 1000000) AS ts FROM p
      WHERE len(f) = 2 AND length(f[1]) > 0 AND regexp_full_match(f[2], '[0-9]{1,18}')),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
             epoch_us(ts) // 5000000 * 5000000 AS ws FROM v)
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*) AS line_count
FROM m WHERE mx IS NULL OR epoch_us(mx) < ws + 10000000 GROUP BY 1, 2, 3
