WITH sources AS (
    SELECT DISTINCT c.object_id AS connection_id, c.list_pos, g.object_id AS gateway_id,
           g.list_pos AS gateway_pos
    FROM tenant_objects c JOIN tenant_objects g ON g.object_id = c.parent_id
    WHERE c.kind = 'connection' AND g.kind = 'gateway'
), uses(workspace_id, connection_id, database_name) AS (
    SELECT workspace_id, connection_id, NULL FROM typed_shortcuts
    UNION ALL
    SELECT workspace_id, source_connection, source_database
    FROM nested_activities WHERE item_id IS NOT NULL
), gateways AS (
    SELECT DISTINCT ON (workspace_id) workspace_id, gateway_id
    FROM uses JOIN sources USING (connection_id)
    GROUP BY workspace_id, gateway_id, gateway_pos
    ORDER BY count(*) DESC, gateway_pos, gateway_id
), serving AS (
    SELECT gateway_id, database_name,
           first(connection_id ORDER BY list_pos, connection_id) AS first_source
    FROM uses JOIN sources USING (connection_id)
    GROUP BY ALL
), databases AS (
    SELECT item_id, first(parameter_value ORDER BY parameter_name) AS database_name
    FROM capture_release_settings
    WHERE parameter_name IN ('Database', 'DatabaseId')
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN coalesce(database_name, '') = '' THEN 'no_database'
                   WHEN lower(database_name) IN (SELECT c.item_id FROM catalog_items c)
                   THEN 'internal'
                   WHEN gateway_id IS NULL THEN 'no_gateway'
                   WHEN first_source IS NULL THEN 'no_match'
                   ELSE 'bound' END AS outcome
    FROM valid_semantic_models
    LEFT JOIN databases USING (item_id)
    LEFT JOIN gateways USING (workspace_id)
    LEFT JOIN serving USING (gateway_id, database_name)
)
SELECT item_id AS model_id, workspace_id, database_name, gateway_id,
       if(outcome = 'bound', first_source, NULL) AS connection_id, outcome
FROM judged
