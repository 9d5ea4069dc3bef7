SELECT top_id AS folder_id, workspace_id,
       count(DISTINCT item_id) FILTER (below.folder_id = top_id) AS direct_items,
       count(DISTINCT item_id) AS total_items,
       count(DISTINCT below.folder_id) - 1 AS subfolders,
       (max(len(ids)) - min(len(ids)))::INT AS levels_below
FROM (SELECT *, unnest(ids) AS top_id FROM folder_descent) below
LEFT JOIN catalog_items USING (workspace_id, folder_id)
GROUP BY top_id, workspace_id
