-- Mean temperature per sensor and ten-second arrival-time window.
SELECT sensor_id, avg(temperature) AS avg_temperature,
       make_timestamp(epoch_us(proc_ts) // 10000000 * 10000000) AS window_start,
       make_timestamp((epoch_us(proc_ts) // 10000000 + 1) * 10000000) AS window_end
FROM (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL)
GROUP BY 1, 3, 4
