SELECT DISTINCT item_id, workspace_id, w.display_name AS workspace_name, item_type, folder_path,
       item_path
FROM placed_items LEFT JOIN workspaces w USING (workspace_id)
