-- Readings that arrive while their sensor's gate is open.
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL),
c AS (SELECT DISTINCT * FROM switch_commands WHERE duration_ms > 0),
u AS (SELECT sensor_id, ts AS t, 1 AS rk, seq, true AS open, NULL::DOUBLE AS temperature,
             NULL::TIMESTAMPTZ AS ts, NULL::TIMESTAMPTZ AS proc_ts FROM c
      UNION ALL
      SELECT sensor_id, ts + duration_ms * INTERVAL 1 MILLISECOND, 0, seq, false, NULL, NULL, NULL FROM c
      UNION ALL
      SELECT sensor_id, proc_ts, 2, seq, NULL, temperature, ts, proc_ts FROM r),
k AS (SELECT *, last_value(open IGNORE NULLS) OVER (
        PARTITION BY sensor_id ORDER BY t, rk, seq ROWS UNBOUNDED PRECEDING) AS is_open FROM u)
SELECT seq, sensor_id, temperature, ts, proc_ts FROM k WHERE rk = 2 AND coalesce(is_open, false)
