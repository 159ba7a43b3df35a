-- Top three items per sliding hour, from the valid landing lines.
WITH b AS (
  SELECT line_id,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM behavior_lines),
v AS (
  SELECT line_id, trim(f[1], ' ') AS u, trim(f[2], ' ') AS i, trim(f[3], ' ') AS c,
         trim(f[4], ' ') AS b, trim(f[5], ' ') AS t
  FROM b WHERE len(f) = 5),
r AS (
  SELECT line_id, i::BIGINT AS item_id, t::BIGINT * 1000000 AS us FROM v
  WHERE regexp_full_match(u, '[0-9]{1,18}') AND regexp_full_match(i, '[0-9]{1,18}')
    AND regexp_full_match(c, '[0-9]{1,18}') AND length(b) > 0 AND regexp_full_match(t, '[0-9]{1,18}')),
cnt AS (
  SELECT make_timestamp((us // 300000000 + 1 + k) * 300000000) AS window_end, item_id, count(*) AS item_count
  FROM r, range(0, 12) q(k) GROUP BY 1, 2)
SELECT window_end, item_id, item_count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY item_count DESC, item_id) AS rank FROM cnt)
WHERE rank <= 3
