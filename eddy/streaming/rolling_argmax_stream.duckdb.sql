-- Hottest reading so far per sensor in arrival order (the later arrival on ties).
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL),
b AS (SELECT seq, sensor_id, ts,
             max({'t': temperature, 'p': epoch_us(proc_ts), 's': seq}) OVER (
               PARTITION BY sensor_id ORDER BY proc_ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
      FROM r)
SELECT b.seq, b.sensor_id, b.ts, best.s AS best_seq, best.t AS best_temperature, r.ts AS best_ts
FROM b JOIN r ON r.seq = best.s
