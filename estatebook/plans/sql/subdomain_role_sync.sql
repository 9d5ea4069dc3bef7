WITH roles AS (
    SELECT * FROM role_assignments
    WHERE scope_kind = 'domain' AND role_name IN ('Admin', 'Contributor')
)
SELECT DISTINCT object_id AS domain_id, wanted.principal_id, parent_id,
       wanted.role_name AS wanted_role, held.role_name AS held_role,
       if(held.role_name IS NULL, 'add', 'update') AS action
FROM tenant_objects
JOIN roles wanted ON wanted.scope_id = parent_id
LEFT JOIN roles held ON held.scope_id = object_id AND held.principal_id = wanted.principal_id
WHERE kind = 'domain'
  AND (held.role_name IS NULL OR (held.role_name = 'Contributor' AND wanted.role_name = 'Admin'))
