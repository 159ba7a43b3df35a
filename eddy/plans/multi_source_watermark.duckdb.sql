-- Watermark of the merged reading and level streams: the slower source holds it back.
WITH u AS (
  SELECT 'reading' AS source, seq, proc_ts AS arrival, ts
  FROM (SELECT DISTINCT * FROM sensor_readings WHERE ts IS NOT NULL)
  UNION ALL
  SELECT 'level', seq, ts, ts FROM (SELECT DISTINCT * FROM smoke_levels)),
d AS (SELECT arrival, max(ts) FILTER (WHERE source = 'reading') AS mr,
             max(ts) FILTER (WHERE source = 'level') AS ml FROM u GROUP BY arrival),
p AS (SELECT arrival, max(mr) OVER w AS r_max, max(ml) OVER w AS l_max FROM d
      WINDOW w AS (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source, seq, arrival, ts,
       CASE WHEN r_max IS NOT NULL AND l_max IS NOT NULL
            THEN make_timestamp(epoch_us(least(r_max, l_max)) - 1000) END AS watermark
FROM u JOIN p USING (arrival)
