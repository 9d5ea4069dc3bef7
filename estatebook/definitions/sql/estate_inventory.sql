WITH placed AS (
    SELECT DISTINCT item_id, item_type, workspace_id, coalesce(capacity_id, '') AS capacity,
           coalesce(d.parent_id, domain_id, '') AS domain,
           (SELECT sum(size_bytes) FROM written_files WHERE item_id = i.item_id) AS bytes
    FROM catalog_items i
    LEFT JOIN workspaces USING (workspace_id)
    LEFT JOIN tenant_objects d ON d.object_id = domain_id AND d.kind = 'domain'
), scoped AS (
    SELECT *, unnest(['tenant', 'capacity', 'domain']) AS scope_kind,
           unnest(['', capacity, domain]) AS scope_id
    FROM placed
)
SELECT scope_kind, scope_id, item_type,
       (SELECT any_value(display_name) FROM tenant_objects
        WHERE object_id = scope_id AND kind = scope_kind) AS scope_name,
       count(*) AS item_count, count(DISTINCT workspace_id) AS workspace_count,
       coalesce(sum(bytes), 0)::BIGINT AS definition_bytes
FROM scoped
GROUP BY scope_kind, scope_id, item_type
