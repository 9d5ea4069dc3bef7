-- What restore_deleted_items returns, but for the ids that it makes up.
WITH lost AS (
    SELECT DISTINCT item_id, workspace_id, item_type, display_name, list_pos
    FROM catalog_items ANTI JOIN catalog_merge USING (workspace_id, item_id)
    WHERE item_type <> 'SQLEndpoint'
), mentions AS (
    SELECT item_id AS dependent_id,
           unnest(regexp_extract_all(lower(try(decode(file_bytes))),
                                     '[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}')) AS id
    FROM written_files SEMI JOIN catalog_merge USING (item_id)
)
SELECT item_id, workspace_id, item_type, display_name, folder_path, backup_at, file_count,
       total_bytes,
       CASE WHEN display_name IS NULL THEN 'unnamed'
            WHEN EXISTS (FROM catalog_merge m
                         WHERE m.workspace_id = lost.workspace_id AND m.item_type = lost.item_type
                           AND m.display_name = lost.display_name) THEN 'name_taken'
            WHEN backup_at IS NULL THEN 'no_backup'
            WHEN count(backup_at) OVER (PARTITION BY workspace_id, item_type, display_name
                                        ORDER BY list_pos, item_id) > 1 THEN 'duplicate'
            ELSE 'restore' END AS action,
       (SELECT count(DISTINCT dependent_id) FROM mentions WHERE id = lost.item_id) AS dependents
FROM lost
JOIN item_paths USING (item_id, workspace_id, item_type)
LEFT JOIN (SELECT DISTINCT ON (item_id) * FROM sound_fetches ORDER BY backup_at DESC)
     USING (item_id)
