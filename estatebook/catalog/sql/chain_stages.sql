-- Each stage of each release chain once.
SELECT DISTINCT chain_id, stage_no, stage.stage_id, stage.display_name, stage.workspace_id
FROM (SELECT object_id AS chain_id, unnest(stages) AS stage,
             (generate_subscripts(stages, 1) - 1)::INT AS stage_no
      FROM tenant_objects WHERE kind = 'release_chain')
