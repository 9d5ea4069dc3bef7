SELECT reference_id, r.kind,
       CASE WHEN reference_uuid IS NOT NULL THEN 'uuid'
            WHEN id IS NOT NULL THEN 'name'
            ELSE 'unresolved' END AS resolution,
       coalesce(reference_uuid, id) AS resolved_id
FROM classified_references r
LEFT JOIN tenant_names n ON n.kind = r.kind AND n.name = reference_text
WHERE r.kind IN ('workspace', 'capacity', 'connection', 'gateway', 'domain', 'tag', 'release_chain')
