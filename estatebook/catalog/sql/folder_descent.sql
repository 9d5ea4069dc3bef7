-- The folders that can be reached from a top folder, with the ids on the way.
WITH RECURSIVE known AS (
    SELECT DISTINCT * REPLACE (nullif(parent_folder_id, '') AS parent_folder_id) FROM folders
), descent(folder_id, workspace_id, is_orphan, directory, ids) AS (
    SELECT folder_id, workspace_id, parent_folder_id IS NOT NULL, display_name, [folder_id]
    FROM known f
    WHERE NOT EXISTS (
        SELECT 1 FROM known WHERE workspace_id = f.workspace_id AND folder_id = f.parent_folder_id)
    UNION ALL
    SELECT f.folder_id, f.workspace_id, is_orphan, directory || '/' || display_name,
           list_append(ids, f.folder_id)
    FROM descent d
    JOIN known f ON f.workspace_id = d.workspace_id AND f.parent_folder_id = d.folder_id
)
SELECT *, if(is_orphan, '/', '') || directory AS folder_path FROM descent
