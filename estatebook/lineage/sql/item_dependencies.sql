WITH links(upstream_id, downstream_id, link_kind) AS (
    SELECT lower(model_id), item_id, 'report_model' FROM bound_reports
    UNION
    SELECT lower(parameter_value), item_id, 'model_source'
    FROM model_values WHERE parameter_name = 'DatabaseId'
    UNION
    SELECT item_id, lower(sink_artifact_id), 'copy_sink' FROM nested_activities
    UNION
    SELECT item_id, unnest([lakehouse_id, warehouse_id, semantic_model_id]), 'dataflow_sink'
    FROM destination_sections
    UNION
    SELECT item_id, item_properties.sql_endpoint.endpoint_id, 'endpoint'
    FROM catalog_items WHERE item_type = 'Lakehouse'
    UNION
    SELECT target_item_id, lakehouse_id, 'shortcut'
    FROM typed_shortcuts WHERE target_type = 'OneLake'
)
SELECT * FROM links WHERE upstream_id <> '' AND downstream_id <> '' AND upstream_id <> downstream_id
