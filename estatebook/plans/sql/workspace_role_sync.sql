WITH lists AS (
    SELECT workspace_id, try(json_extract(decode(file_bytes), '$[*]')) AS entries
    FROM repo_files WHERE file_path = 'workspaces_roles.json'
), wanted AS (
    SELECT workspace_id, entry_no,
           if(json_type(e, '$.user_uuid') = 'VARCHAR', e ->> '$.user_uuid', NULL) AS user_uuid,
           if(json_type(e, '$.user_type') = 'VARCHAR', e ->> '$.user_type', 'User') AS user_type,
           if(json_type(e, '$.role') = 'VARCHAR', e ->> '$.role', 'Admin') AS wanted_role,
           user_uuid IS NOT NULL
               AND user_type IN ('User', 'Group', 'ServicePrincipal', 'ServicePrincipalProfile')
               AND wanted_role IN ('Admin', 'Contributor', 'Member', 'Viewer') AS is_valid
    FROM (SELECT workspace_id, unnest(entries) AS e,
                 (generate_subscripts(entries, 1) - 1)::INT AS entry_no
          FROM lists
          WHERE len(list_filter(entries, lambda e: json_type(e) = 'OBJECT')) = len(entries))
)
SELECT workspace_id, entry_no, user_uuid, user_type, wanted_role, role_name AS held_role,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN entry_no < max(entry_no) OVER (PARTITION BY workspace_id, user_uuid, is_valid)
            THEN 'superseded'
            WHEN role_name IS NULL THEN 'add'
            WHEN role_name <> wanted_role THEN 'update'
            ELSE 'keep' END AS action
FROM wanted
LEFT JOIN (SELECT DISTINCT * FROM role_assignments)
       ON scope_id = workspace_id AND principal_id = user_uuid
