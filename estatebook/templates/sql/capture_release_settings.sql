WITH found(item_id, parameter_name, parameter_value, parameter_type) AS (
    SELECT item_id, parameter_name, parameter_value, 'string' FROM model_values
    UNION
    SELECT item_id, variable_name, variable_value, parameter_type FROM notebook_values
    UNION
    SELECT item_id,
           activity_name || '_' || subactivity_name || '_' || unnest(
               ['source_database', 'source_connection', 'sink_workspace_id', 'sink_artifact_id']),
           unnest([source_database, source_connection, sink_workspace_id, sink_artifact_id]),
           'string'
    FROM nested_activities
    UNION
    SELECT item_id,
           query_name || '_'
               || unnest(['workspaceId', 'lakehouseId', 'warehouseId', 'semanticModelId']),
           unnest([workspace_ref, lakehouse_id, warehouse_id, semantic_model_id]),
           'string'
    FROM destination_sections
)
SELECT DISTINCT found.*, workspace_id, item_type
FROM found JOIN catalog_items USING (item_id)
WHERE parameter_name IS NOT NULL AND parameter_value IS NOT NULL
