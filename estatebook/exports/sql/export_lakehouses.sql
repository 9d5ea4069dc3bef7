SELECT workspace_id, item_path, item_id,
       '.platform,metadata.json,shortcuts.metadata.json' AS file_names,
       item_type AS platform_type, display_name AS platform_name,
       description AS platform_description, '2.0' AS platform_version,
       '00000000-0000-0000-0000-000000000000' AS logical_id,
       coalesce(len(shortcuts), 0)::INT AS shortcut_count
FROM placed_items
WHERE item_type = 'Lakehouse' AND is_safe AND display_name NOT ILIKE '%staging%'
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, item_path ORDER BY list_pos DESC, item_id DESC) = 1
