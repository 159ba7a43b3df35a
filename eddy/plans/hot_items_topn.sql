-- The three most counted items per hopping-window end (one hour, sliding
-- by five minutes), ties to the smaller item id.  Items that three others
-- exceed are left out before the ranking, which then has few rows to sort.
WITH panes AS (
  SELECT item_id,
         floor(unix_micros(ts) / 300000000) AS pane,
         count(DISTINCT seq) AS n
  FROM user_behavior
  WHERE ts IS NOT NULL
  GROUP BY item_id, floor(unix_micros(ts) / 300000000)
),
near_panes AS (
  SELECT item_id,
         pane,
         collect_list(struct(pane, n)) OVER (PARTITION BY item_id ORDER BY pane
                                             RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS near,
         least(lead(pane) OVER (PARTITION BY item_id ORDER BY pane), pane + 12) AS last_end
  FROM panes
),
counts AS (
  SELECT item_id,
         aggregate(filter(near, p -> p.pane >= end_pane - 12), 0L, (total, p) -> total + p.n) AS item_count,
         timestamp_micros(end_pane * 300000000) AS window_end
  FROM near_panes
  LATERAL VIEW explode(sequence(pane + 1, last_end)) ends AS end_pane
),
least_counts AS (
  SELECT window_end, min(item_count) AS least_count
  FROM (
    SELECT window_end, item_count,
           sum(count(*)) OVER (PARTITION BY window_end ORDER BY item_count DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above
    FROM counts
    GROUP BY window_end, item_count
  ) times
  WHERE coalesce(above, 0) < 3
  GROUP BY window_end
)
SELECT item_id, item_count, window_end, row_num
FROM (
  SELECT /*+ BROADCAST(least_counts) */
         item_id, item_count, window_end,
         CAST(row_number() OVER (PARTITION BY window_end
                                 ORDER BY item_count DESC, item_id) AS INT) AS row_num
  FROM counts
  JOIN least_counts USING (window_end)
  WHERE item_count >= least_count
) ranked
WHERE row_num <= 3
