WITH lists AS (
    SELECT workspace_id, try(json_extract(decode(file_bytes), '$[*]')) AS entries
    FROM support_files WHERE file_path = 'connections_roles.json'
), wanted AS (
    SELECT workspace_id, entry_no,
           if(json_type(e, '$.user_uuid') = 'VARCHAR', e ->> '$.user_uuid', NULL) AS user_uuid,
           if(json_type(e, '$.user_type') = 'VARCHAR', e ->> '$.user_type', 'User') AS user_type,
           if(json_type(e, '$.role') = 'VARCHAR', e ->> '$.role', 'User') AS wanted_role,
           user_uuid IS NOT NULL
               AND user_type IN ('User', 'Group', 'ServicePrincipal', 'ServicePrincipalProfile')
               AND wanted_role IN ('Owner', 'User', 'UserWithReshare') AS is_valid
    FROM (SELECT workspace_id, unnest(entries) AS e,
                 (generate_subscripts(entries, 1) - 1)::INT AS entry_no
          FROM lists
          WHERE len(list_filter(entries, lambda e: json_type(e) = 'OBJECT')) = len(entries))
), used AS (
    SELECT workspace_id, connection_id AS used_id FROM typed_shortcuts WHERE used_id IS NOT NULL
    UNION
    SELECT workspace_id, source_connection
    FROM nested_activities WHERE item_id IS NOT NULL AND source_connection IS NOT NULL
), spread AS (
    SELECT wanted.*, coalesce(used_id, '') AS connection_id,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN entry_no < max(entry_no) OVER (PARTITION BY workspace_id, user_uuid, is_valid)
                THEN 'superseded'
                WHEN coalesce(used_id, '') NOT IN (
                    SELECT object_id FROM tenant_objects WHERE kind = 'connection')
                THEN 'no_connection' END AS flaw
    FROM wanted LEFT JOIN used USING (workspace_id)
)
SELECT workspace_id, entry_no, connection_id, user_uuid, user_type, wanted_role,
       role_name AS held_role,
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN count(DISTINCT wanted_role) OVER (PARTITION BY connection_id, user_uuid, flaw) > 1
            THEN 'conflict'
            WHEN role_name IS NULL THEN 'add'
            WHEN role_name <> wanted_role THEN 'update'
            ELSE 'keep' END AS action
FROM spread
LEFT JOIN (SELECT DISTINCT * FROM role_assignments)
       ON scope_id = connection_id AND principal_id = user_uuid
