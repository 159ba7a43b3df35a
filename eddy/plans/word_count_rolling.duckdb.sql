-- Each word occurrence with the word's count so far in (seq, position) order.
WITH m AS (SELECT seq, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws
           FROM topic_records WHERE topic = 'chat-lines'),
o AS (SELECT seq, unnest(range(1, len(ws) + 1)) AS position, unnest(ws) AS word FROM m)
SELECT seq, position, word, row_number() OVER (PARTITION BY word ORDER BY seq, position) AS count_so_far FROM o
