WITH roles AS (
    SELECT DISTINCT scope_id, principal_id, role_name
    FROM role_assignments
    WHERE scope_kind = 'workspace' AND scope_id IN (SELECT workspace_id FROM workspaces)
), measured AS (
    SELECT *, count(*) FILTER (role_name = 'Admin') OVER (PARTITION BY scope_id) AS admins,
           (SELECT count(DISTINCT item_id) FROM catalog_items WHERE workspace_id = scope_id)
               AS items
    FROM roles
)
SELECT principal_id,
       arg_min(role_name, list_position(['Admin', 'Member', 'Contributor', 'Viewer'], role_name))
           AS highest_role,
       count(*) AS workspace_count,
       count(*) FILTER (role_name = 'Admin') AS admin_count,
       count(*) FILTER (role_name = 'Admin' AND admins = 1) AS sole_admin_count,
       sum(items)::BIGINT AS reachable_items,
       principal_id IN (SELECT object_id FROM tenant_objects) AS in_directory
FROM measured
GROUP BY principal_id
