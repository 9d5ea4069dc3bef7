WITH asked AS (
    SELECT r.*, coalesce(scope_uuid, id) AS workspace_id
    FROM classified_references r
    LEFT JOIN tenant_names n ON n.kind = 'workspace' AND n.name = scope_text
    WHERE r.kind IN ('item', 'folder', 'Notebook', 'DataPipeline', 'Dataflow', 'SemanticModel',
                     'Report', 'VariableLibrary', 'Lakehouse', 'Warehouse', 'Environment')
), listed(workspace_id, kind, reference_text, list_pos, id) AS (
    SELECT workspace_id, 'item', display_name || '.' || item_type, list_pos, item_id
    FROM catalog_items
    UNION ALL
    SELECT workspace_id, item_type, display_name, list_pos, item_id
    FROM catalog_items WHERE item_type NOT IN ('item', 'folder')
    UNION ALL
    SELECT workspace_id, 'folder', display_name, list_pos, folder_id FROM folders
)
SELECT reference_id, kind, workspace_id,
       CASE WHEN reference_uuid IS NOT NULL THEN 'uuid'
            WHEN id IS NOT NULL THEN 'name'
            ELSE 'unresolved' END AS resolution,
       coalesce(reference_uuid, id) AS resolved_id
FROM asked LEFT JOIN listed USING (workspace_id, kind, reference_text)
QUALIFY row_number() OVER (PARTITION BY reference_id ORDER BY list_pos, id) = 1
