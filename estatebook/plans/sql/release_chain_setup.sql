WITH titles(rank, suffix, stage_name) AS (
    VALUES (0, '-DEV', 'Development'), (1, '-STG', 'Test'), (2, '-PRD', 'Production')
), wanted AS (
    SELECT workspace_name, left(workspace_name, -4) || ' releases' AS chain_name, stage_name,
           row_number() OVER (PARTITION BY chain_name ORDER BY rank) AS new_place
    FROM (SELECT workspace_name FROM workspace_provisioning
          UNION SELECT display_name FROM workspaces)
    JOIN titles ON ends_with(workspace_name, suffix) AND workspace_name <> suffix
    QUALIFY count(*) OVER (PARTITION BY chain_name) > 1
), chains AS (
    FROM tenant_objects WHERE kind = 'release_chain'
), found AS (
    SELECT wanted.*, object_id AS existing_chain_id, stages,
           (SELECT first(workspace_id ORDER BY w.list_pos, workspace_id) FROM workspaces w
            WHERE w.display_name = workspace_name) AS existing_workspace_id,
           if(len(stages) > 0, list_position([s.display_name FOR s IN stages], stage_name),
              new_place) AS place
    FROM wanted
    LEFT JOIN (SELECT DISTINCT ON (display_name) * FROM chains ORDER BY list_pos, object_id)
           ON display_name = chain_name
)
SELECT workspace_name, existing_workspace_id, chain_name, existing_chain_id, stage_name,
       (place - 1)::INT AS stage_no, stages[place].workspace_id AS held_workspace_id,
       CASE WHEN held_workspace_id = existing_workspace_id THEN 'keep'
            WHEN existing_workspace_id IN (SELECT unnest(c.stages).workspace_id FROM chains c)
            THEN 'assigned_elsewhere'
            WHEN place IS NULL THEN 'no_stage'
            WHEN held_workspace_id IS NOT NULL THEN 'occupied'
            ELSE 'assign' END AS action
FROM found
