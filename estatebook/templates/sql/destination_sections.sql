-- The destinations of all dataflows, in checkouts and deployed.
WITH sections AS (
    SELECT workspace_id, file_path, item_id,
           unnest(regexp_extract_all(text, pattern, 1)) AS query_name,
           unnest(regexp_extract_all(text, pattern, 2)) AS body,
           (generate_subscripts(regexp_extract_all(text, pattern), 1) - 1)::INT AS section_no
    FROM main_texts,
         (SELECT '(?s)shared\s+([\pL\pN_]+)_DataDestination\s*=\s*let(.*?)in\s*[\pL\pN_]+;'
              AS pattern)
    WHERE item_type = 'Dataflow'
)
SELECT workspace_id, file_path, item_id, section_no, query_name,
       query_name || '_DataDestination' AS destination_name,
       regexp_extract_all(body, 'workspaceId\s*=\s*"([a-f0-9-]+)"', 1)[1] AS workspace_ref,
       regexp_extract_all(body, 'lakehouseId\s*=\s*"([a-f0-9-]+)"', 1)[1] AS lakehouse_id,
       regexp_extract_all(body, 'warehouseId\s*=\s*"([a-f0-9-]+)"', 1)[1] AS warehouse_id,
       regexp_extract_all(body, 'semanticModelId\s*=\s*"([a-f0-9-]+)"', 1)[1] AS semantic_model_id,
       CASE WHEN semantic_model_id IS NOT NULL THEN 'SemanticModel'
            WHEN warehouse_id IS NOT NULL THEN 'Warehouse'
            WHEN lakehouse_id IS NOT NULL THEN 'Lakehouse' END AS destination_type
FROM sections
WHERE coalesce(workspace_ref, destination_type) IS NOT NULL
