-- One document per reading with id sensor|epoch millis|seq.
SELECT DISTINCT sensor_id || '|' || CAST(epoch_ms(ts) AS VARCHAR) || '|' || CAST(seq AS VARCHAR) AS doc_id,
       '{"' || sensor_id || '":"' || CAST(temperature AS VARCHAR) || '"}' AS doc
FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
