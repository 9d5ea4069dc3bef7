SELECT DISTINCT item_id, workspace_id, display_name, description, folder_id
FROM catalog_items m
WHERE item_type = 'SemanticModel'
  AND NOT coalesce(contains(lower(display_name), 'staging'), false)
  AND NOT EXISTS (
      SELECT 1 FROM catalog_items s
      WHERE s.workspace_id = m.workspace_id AND s.item_type IN ('Lakehouse', 'Warehouse')
        AND s.display_name <> '' AND contains(lower(m.display_name), lower(s.display_name)))
