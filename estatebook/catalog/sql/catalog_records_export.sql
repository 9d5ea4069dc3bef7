SELECT DISTINCT item_id, workspace_id, list_pos, item_type, display_name, description, folder_id,
       item_properties.sql_endpoint.endpoint_id AS endpoint_id,
       len(shortcuts)::INT AS shortcut_count
FROM catalog_items
