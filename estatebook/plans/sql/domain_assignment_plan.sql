WITH domains AS (
    SELECT * FROM tenant_objects WHERE kind = 'domain'
), homes AS (
    SELECT principal_id, object_id, list_pos
    FROM role_assignments JOIN domains ON object_id = scope_id
    WHERE scope_kind = 'domain' AND role_name IN ('Admin', 'Contributor')
    QUALIFY row_number() OVER (
        PARTITION BY principal_id ORDER BY role_name, list_pos, object_id) = 1
), votes AS (
    SELECT scope_id, object_id, count(DISTINCT principal_id) AS admins
    FROM role_assignments JOIN homes USING (principal_id)
    WHERE scope_kind = 'workspace' AND role_name = 'Admin'
    GROUP BY scope_id, object_id, list_pos
    QUALIFY row_number() OVER (PARTITION BY scope_id ORDER BY admins DESC, list_pos, object_id) = 1
)
SELECT DISTINCT workspace_id, w.domain_id AS lost_domain_id, object_id AS domain_id,
       coalesce(admins, 0) AS admin_count
FROM workspaces w
LEFT JOIN votes ON scope_id = workspace_id
WHERE w.domain_id IS NULL OR w.domain_id NOT IN (SELECT object_id FROM domains)
