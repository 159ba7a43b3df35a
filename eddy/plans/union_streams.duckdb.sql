-- All user activity as one stream.
SELECT 'login' AS source, seq, user_id, event_type, ts FROM login_events
UNION ALL SELECT 'order', seq, user_id, event_type, ts FROM order_events
UNION ALL SELECT 'behavior', seq, user_id, behavior, ts FROM user_behavior
