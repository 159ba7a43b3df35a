-- Arrival rows and distinct follow-ups ten seconds later in event time.
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL)
SELECT sensor_id, 'arrival' AS kind, ts, seq FROM r
UNION ALL
SELECT DISTINCT sensor_id, 'followup', ts + INTERVAL 10 SECOND, CAST(NULL AS BIGINT) FROM r
