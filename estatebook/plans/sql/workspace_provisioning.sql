WITH documents AS (
    SELECT workspace_id, try(decode(file_bytes)::JSON) AS document
    FROM support_files WHERE file_path = 'branches.json'
), entries AS (
    SELECT workspace_id, e.key AS branch, arg_max(e.value, e.id) ->> '$' AS suffix
    FROM (FROM documents WHERE json_type(document) = 'OBJECT'), json_each(document) e
    GROUP BY ALL
    HAVING arg_max(e.type, e.id) = 'VARCHAR' AND suffix <> ''
), projects AS (
    SELECT workspace_id, list_pos, capacity_id, left(display_name, -max(len(suffix))) AS project
    FROM entries JOIN workspaces USING (workspace_id)
    WHERE ends_with(display_name, suffix)
    GROUP BY workspace_id, list_pos, capacity_id, display_name
), wanted AS (
    SELECT project || suffix AS workspace_name,
           string_agg(DISTINCT branch, ',' ORDER BY branch) AS branches,
           count(DISTINCT workspace_id) AS checkouts,
           first(workspace_id ORDER BY list_pos, workspace_id) AS source_workspace_id,
           first(capacity_id ORDER BY list_pos, workspace_id) AS capacity
    FROM entries JOIN projects USING (workspace_id)
    GROUP BY ALL
), existing AS (
    SELECT display_name AS workspace_name,
           first(workspace_id ORDER BY list_pos, workspace_id) AS existing_id
    FROM workspaces
    GROUP BY ALL
)
SELECT workspace_name, branches, checkouts, source_workspace_id, existing_id,
       if(existing_id IS NULL, 'create', 'keep') AS action,
       if(existing_id IS NULL, capacity, NULL) AS capacity_id,
       if(existing_id IS NULL,
          (SELECT count(*)::INT FROM workspace_role_sync r
           WHERE workspace_id = source_workspace_id AND r.action NOT IN ('invalid', 'superseded')),
          NULL) AS role_count
FROM wanted LEFT JOIN existing USING (workspace_name)
