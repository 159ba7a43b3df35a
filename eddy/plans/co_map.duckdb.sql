-- Readings and switch commands merged, each mapped on its own.
SELECT 'reading' AS source, seq, sensor_id, ts, CAST(temperature AS VARCHAR) AS detail FROM sensor_readings
UNION ALL
SELECT 'command', seq, sensor_id, ts, CAST(duration_ms AS VARCHAR) FROM switch_commands
