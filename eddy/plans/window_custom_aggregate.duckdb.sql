-- Count and mean temperature per sensor and five-second event-time window.
SELECT sensor_id,
       make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end,
       count(*) AS reading_count, avg(temperature) AS avg_temperature
FROM (SELECT DISTINCT * FROM sensor_readings
      WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)
GROUP BY 1, 2, 3
