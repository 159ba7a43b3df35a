-- Every chat message on topic chat-out, without a key.
SELECT 'chat-out' AS topic, CAST(NULL AS VARCHAR) AS msg_key, value FROM topic_records WHERE topic = 'chat-lines'
