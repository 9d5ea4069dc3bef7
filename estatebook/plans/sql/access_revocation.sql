WITH lists AS (
    SELECT workspace_id, list(user_uuid) AS principals
    FROM workspace_role_sync
    GROUP BY ALL
    HAVING bool_and(action <> 'invalid')
), judged AS (
    SELECT DISTINCT scope_id, principal_id, scope_kind, role_name,
           CASE WHEN principal_id NOT IN (SELECT object_id FROM tenant_objects)
                     AND principal.kind IS DISTINCT FROM 'ServicePrincipalProfile'
                THEN 'left_directory'
                WHEN scope_kind = 'workspace' AND NOT list_contains(principals, principal_id)
                THEN 'not_listed' END AS reason,
           role_name = if(scope_kind = 'connection', 'Owner', 'Admin') AS administers
    FROM role_assignments LEFT JOIN lists ON workspace_id = scope_id
), decided AS (
    SELECT *, if(administers AND bool_and(reason IS NOT NULL)
                                 OVER (PARTITION BY scope_id, administers),
                 'hold', 'revoke') AS action
    FROM judged
)
SELECT * EXCLUDE (administers),
       count(*) FILTER (administers AND (reason IS NULL OR action = 'hold'))
           OVER (PARTITION BY scope_id) AS administrators_left
FROM decided
QUALIFY reason IS NOT NULL
