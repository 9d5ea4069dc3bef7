WITH votes AS (
    SELECT capacity_id, domain_id, d.list_pos, count(DISTINCT workspace_id) AS workspaces
    FROM workspaces JOIN tenant_objects d ON d.object_id = domain_id AND d.kind = 'domain'
    WHERE capacity_id IN (SELECT object_id FROM tenant_objects WHERE kind = 'capacity')
    GROUP BY ALL
), mapped AS (
    SELECT capacity_id, first(domain_id ORDER BY workspaces DESC, list_pos, domain_id) AS mapped_id
    FROM votes
    GROUP BY ALL
)
SELECT DISTINCT workspace_id, capacity_id, domain_id AS old_domain_id,
       coalesce(mapped_id, domain_id) AS new_domain_id,
       CASE WHEN mapped_id IS NULL THEN 'untouched'
            WHEN domain_id IS NULL THEN 'assign'
            WHEN domain_id = mapped_id THEN 'keep'
            ELSE 'override' END AS action
FROM workspaces LEFT JOIN mapped USING (capacity_id)
