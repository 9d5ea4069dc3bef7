SELECT reference_id, suffix, scope_text || suffix AS workspace_name, id AS workspace_id,
       CASE WHEN suffix IS NULL THEN 'unmapped_branch'
            WHEN id IS NULL THEN 'no_workspace'
            ELSE 'resolved' END AS outcome
FROM name_references r
LEFT JOIN (VALUES ('main', '-PRD'), ('master', '-PRD'), ('dev', '-DEV'), ('develop', '-DEV'),
                  ('staging', '-STG')) branches(branch, suffix) ON branch = reference_text
LEFT JOIN tenant_names n ON n.kind = 'workspace' AND n.name = scope_text || suffix
WHERE r.kind = 'branch'
