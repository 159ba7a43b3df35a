-- Valid 'key time' lines of the sensor-lines topic as typed rows.
WITH p AS (SELECT seq, string_split(value, ' ') AS f FROM topic_records WHERE topic = 'sensor-lines'),
v AS (SELECT seq, f[1] AS sensor_id, make_timestamp(f[2]::BIGINT * 1000000) AS ts FROM p
      WHERE len(f) = 2 AND length(f[1]) > 0 AND regexp_full_match(f[2], '[0-9]{1,18}'))
SELECT seq, sensor_id, ts FROM v
