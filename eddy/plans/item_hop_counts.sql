-- Records per item in hopping windows of one hour that slide by five
-- minutes, reported with the window end.  Records are first counted per
-- five-minute pane (repeated deliveries share seq and count once).  Each pane
-- then makes the windows in which it is the item's last pane, from the
-- counts of the panes up to an hour before it.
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
)
SELECT item_id,
       aggregate(filter(near, p -> p.pane >= end_pane - 12), 0L, (total, p) -> total + p.n) AS item_count,
       timestamp_micros(end_pane * 300000000) AS window_end
FROM near_panes
LATERAL VIEW explode(sequence(pane + 1, last_end)) ends AS end_pane
