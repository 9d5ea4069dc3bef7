-- Each item once, with its paths.
SELECT DISTINCT i.*, folder_path,
       coalesce(directory || '/', '') || display_name || '.' || item_type AS item_path,
       coalesce(NOT list_has_any(string_split(item_path, '/'), ['', '..']), false) AS is_safe
FROM catalog_items i
LEFT JOIN folder_descent f
       ON f.workspace_id = i.workspace_id AND f.folder_id = nullif(i.folder_id, '')
