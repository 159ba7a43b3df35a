-- Distinct records per item.
SELECT item_id, count(DISTINCT seq) AS record_count FROM user_behavior GROUP BY item_id
