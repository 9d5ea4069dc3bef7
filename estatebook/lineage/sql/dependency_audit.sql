SELECT *, 'missing_item' AS finding
FROM located_links
WHERE upstream_workspace_id IS NULL OR downstream_workspace_id IS NULL
UNION
SELECT l.*, 'crosses_stages'
FROM located_links l
JOIN chain_stages a ON a.workspace_id = upstream_workspace_id
JOIN chain_stages b ON b.workspace_id = downstream_workspace_id AND b.chain_id = a.chain_id
WHERE upstream_workspace_id <> downstream_workspace_id
