-- The links with the workspace of each end.
SELECT DISTINCT l.*, u.workspace_id AS upstream_workspace_id,
       d.workspace_id AS downstream_workspace_id
FROM item_dependencies l
LEFT JOIN catalog_items u ON u.item_id = upstream_id
LEFT JOIN catalog_items d ON d.item_id = downstream_id
