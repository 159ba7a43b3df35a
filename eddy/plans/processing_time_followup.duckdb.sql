-- Arrival rows and distinct follow-ups ten seconds later on the arrival clock.
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, 'arrival' AS kind, proc_ts AS time, seq FROM r
UNION ALL
SELECT DISTINCT sensor_id, 'followup', proc_ts + INTERVAL 10 SECOND, CAST(NULL AS BIGINT) FROM r
