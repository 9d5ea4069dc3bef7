WITH homes AS (
    SELECT DISTINCT workspace_id, capacity_id, domain_id, c.object_id IS NOT NULL AS is_placed,
           c.list_pos, c.display_name
    FROM workspaces LEFT JOIN tenant_objects c ON kind = 'capacity' AND object_id = capacity_id
), chained AS (
    SELECT object_id, unnest(stages).workspace_id AS workspace_id
    FROM tenant_objects WHERE kind = 'release_chain'
), nearest AS (
    SELECT own.workspace_id, peer.capacity_id, peer.list_pos, peer.display_name,
           CASE WHEN EXISTS (FROM chained a JOIN chained b USING (object_id)
                             WHERE a.workspace_id = own.workspace_id
                               AND b.workspace_id = peer.workspace_id) THEN 1
                WHEN own.domain_id = peer.domain_id AND own.domain_id <> '' THEN 2
                ELSE 3 END AS distance
    FROM homes own JOIN homes peer ON peer.is_placed AND NOT own.is_placed
    QUALIFY distance = min(distance) OVER (PARTITION BY own.workspace_id)
), chosen AS (
    SELECT DISTINCT ON (workspace_id) *, sum(votes) OVER (PARTITION BY workspace_id) AS peers
    FROM (SELECT *, count(*) AS votes FROM nearest GROUP BY ALL)
    ORDER BY votes DESC, list_pos, capacity_id
)
SELECT workspace_id, homes.capacity_id AS old_capacity_id,
       if(homes.capacity_id <> '', 'unknown_capacity', 'no_capacity') AS problem,
       coalesce(['chain', 'domain', 'tenant'][distance], 'none') AS basis,
       chosen.capacity_id AS new_capacity_id, chosen.display_name AS capacity_name,
       coalesce(peers, 0)::BIGINT AS peers, coalesce(votes, 0) AS votes
FROM homes LEFT JOIN chosen USING (workspace_id)
WHERE NOT is_placed
