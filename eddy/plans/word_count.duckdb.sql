-- Occurrences per word of the chat topic, split at single spaces.
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(value, ' ')) AS word FROM topic_records WHERE topic = 'chat-lines')
WHERE word <> '' GROUP BY word
