WITH matched AS (
    SELECT workspace_id, item_path, item_id
    FROM deploy_plan SEMI JOIN item_definitions USING (item_id)
), local_files AS (
    SELECT m.*, relative_path, file_bytes
    FROM matched m JOIN item_folder_files USING (workspace_id, item_path)
    WHERE is_packed
), remote_files AS (
    SELECT m.*, file_path AS relative_path, file_bytes
    FROM matched m JOIN written_files USING (item_id)
)
SELECT workspace_id, item_path, relative_path, item_id,
       CASE WHEN r.file_bytes IS NULL THEN 'only_local'
            WHEN l.file_bytes IS NULL THEN 'only_remote'
            ELSE 'changed' END AS drift,
       octet_length(l.file_bytes) AS local_bytes, octet_length(r.file_bytes) AS remote_bytes
FROM local_files l FULL JOIN remote_files r USING (workspace_id, item_path, item_id, relative_path)
WHERE l.file_bytes IS DISTINCT FROM r.file_bytes
