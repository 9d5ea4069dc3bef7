-- The first listed tenant-wide object of every kind and name.
SELECT kind, display_name AS name, first(id ORDER BY list_pos, id) AS id
FROM (SELECT 'workspace' AS kind, display_name, list_pos, workspace_id AS id FROM workspaces
      UNION ALL
      SELECT kind, display_name, list_pos, object_id FROM tenant_objects WHERE kind <> 'workspace')
GROUP BY kind, display_name
