-- Each shortcut once, with the type of the item that an internal one points at.
SELECT DISTINCT lakehouse_id, shortcut_no, s.workspace_id, shortcut.*, t.item_type AS artifact_type
FROM (SELECT item_id AS lakehouse_id, workspace_id, unnest(shortcuts) AS shortcut,
             (generate_subscripts(shortcuts, 1) - 1)::INT AS shortcut_no
      FROM catalog_items WHERE item_type = 'Lakehouse') s
LEFT JOIN catalog_items t
       ON shortcut.target_type = 'OneLake'
      AND t.workspace_id = shortcut.target_workspace_id AND t.item_id = shortcut.target_item_id
