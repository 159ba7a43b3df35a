-- Hottest reading so far per sensor (the later one on ties), for every reading.
WITH r AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL),
b AS (SELECT seq, sensor_id, ts,
             max({'t': temperature, 'u': epoch_us(ts), 's': seq}) OVER (
               PARTITION BY sensor_id ORDER BY ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
      FROM r)
SELECT seq, sensor_id, ts, best.s AS best_seq, best.t AS best_temperature,
       make_timestamp(best.u) AS best_ts
FROM b
