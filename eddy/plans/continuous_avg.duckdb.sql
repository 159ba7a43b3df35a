-- Mean temperature per sensor.
SELECT sensor_id, avg(temperature) AS avg_temperature
FROM (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL)
GROUP BY sensor_id
