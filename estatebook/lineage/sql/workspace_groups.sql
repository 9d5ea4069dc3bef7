WITH RECURSIVE joined AS (
    SELECT DISTINCT unnest([upstream_workspace_id, downstream_workspace_id]) AS here,
                    unnest([downstream_workspace_id, upstream_workspace_id]) AS there
    FROM located_links
    WHERE upstream_workspace_id <> downstream_workspace_id
      AND upstream_workspace_id IN (SELECT workspace_id FROM workspaces)
      AND downstream_workspace_id IN (SELECT workspace_id FROM workspaces)
), labels(workspace_id, label) AS (
    SELECT workspace_id, workspace_id FROM workspaces
    UNION
    SELECT there, label FROM labels JOIN joined ON here = workspace_id WHERE label < there
)
SELECT workspace_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size,
       (SELECT count(*) FROM joined WHERE here = workspace_id) AS neighbours
FROM labels
GROUP BY workspace_id
