-- Mean temperature per sensor and five-second arrival-time window.
SELECT sensor_id,
       make_timestamp(epoch_us(proc_ts) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(proc_ts) // 5000000 + 1) * 5000000) AS window_end,
       avg(temperature) AS avg_temperature
FROM (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL)
GROUP BY 1, 2, 3
