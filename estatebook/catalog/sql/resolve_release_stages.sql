SELECT reference_id, coalesce(scope_uuid, n.id) AS chain_id, stage_no, stage_id,
       s.workspace_id AS stage_workspace_id
FROM classified_references r
LEFT JOIN tenant_names n ON n.kind = 'release_chain' AND n.name = scope_text
LEFT JOIN chain_stages s
       ON s.chain_id = coalesce(scope_uuid, n.id) AND s.display_name = reference_text
WHERE r.kind = 'stage'
QUALIFY row_number() OVER (PARTITION BY reference_id ORDER BY stage_no) = 1
