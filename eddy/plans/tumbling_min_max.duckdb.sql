-- Extremes per sensor and five-second arrival-time window.
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       make_timestamp(epoch_us(proc_ts) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(proc_ts) // 5000000 + 1) * 5000000) AS window_end
FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 4, 5
