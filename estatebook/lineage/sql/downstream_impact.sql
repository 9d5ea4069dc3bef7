SELECT o.item_id, o.item_type, count(DISTINCT id) AS reached_ids,
       count(DISTINCT id) FILTER (r.item_type = 'Report') AS reached_reports,
       count(DISTINCT r.workspace_id) AS reached_workspaces, max(hops) AS max_hops
FROM reached_pairs
JOIN catalog_items o ON o.item_id = origin
LEFT JOIN catalog_items r ON r.item_id = id
WHERE id <> origin
GROUP BY o.item_id, o.item_type
