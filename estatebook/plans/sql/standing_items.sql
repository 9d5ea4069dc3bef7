-- The item that each name stands for in its workspace.
SELECT DISTINCT ON (workspace_id, item_type, display_name) *
FROM catalog_items
WHERE display_name IS NOT NULL
ORDER BY list_pos, item_id
