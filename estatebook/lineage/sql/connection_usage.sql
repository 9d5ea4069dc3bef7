WITH uses(connection_id, item_id, workspace_id, kind) AS (
    SELECT connection_id, lakehouse_id, workspace_id, 'shortcut' FROM typed_shortcuts
    UNION ALL
    SELECT source_connection, item_id, workspace_id, 'activity'
    FROM nested_activities WHERE item_id IS NOT NULL
), listed AS (
    SELECT DISTINCT object_id, display_name, parent_id FROM tenant_objects WHERE kind = 'connection'
)
SELECT coalesce(object_id, uses.connection_id) AS connection_id,
       display_name AS connection_name, parent_id AS gateway_id,
       count(*) FILTER (kind = 'shortcut') AS shortcut_uses,
       count(*) FILTER (kind = 'activity') AS activity_uses,
       count(DISTINCT item_id) AS item_count, count(DISTINCT workspace_id) AS workspace_count,
       CASE WHEN count(object_id) = 0 THEN 'missing'
            WHEN count(kind) = 0 THEN 'unused'
            ELSE 'used' END AS usage_state
FROM listed FULL JOIN uses ON uses.connection_id = object_id
WHERE coalesce(object_id, uses.connection_id) IS NOT NULL
GROUP BY 1, 2, 3
