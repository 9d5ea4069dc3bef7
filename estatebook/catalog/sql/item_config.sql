SELECT workspace_id, item_type, display_name, item_id, description,
       coalesce(folder_id, '') AS folder_id
FROM catalog_items
WHERE display_name IS NOT NULL
  AND (item_type IN ('DataPipeline', 'Dataflow', 'Environment', 'Notebook', 'Report')
       OR item_id IN (SELECT item_id FROM valid_semantic_models))
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, item_type, display_name ORDER BY list_pos DESC, item_id DESC) = 1
