-- Per stage pair, all that would point into another stage than the target, and what it becomes.
WITH others AS (
    SELECT DISTINCT p.chain_id, p.stage_no, target, s.workspace_id
    FROM neighbouring_stages p JOIN chain_stages s USING (chain_id)
    WHERE s.workspace_id <> target
), offers(chain_id, stage_no, kind, source_text, target_text) AS (
    SELECT chain_id, stage_no, 'workspace', workspace_id, target FROM others
    UNION
    SELECT chain_id, stage_no, 'workspace_name', '/' || own.display_name || ';',
           '/' || twin.display_name || ';'
    FROM others JOIN workspaces own USING (workspace_id)
    LEFT JOIN workspaces twin ON twin.workspace_id = target
    UNION
    SELECT chain_id, stage_no, unnest(['item', 'address', 'address']),
           unnest([own.item_id, own.item_properties.connection_string,
                   own.item_properties.sql_endpoint.connection_string]),
           unnest([twin.item_id, twin.item_properties.connection_string,
                   twin.item_properties.sql_endpoint.connection_string])
    FROM others JOIN catalog_items own USING (workspace_id)
    LEFT JOIN standing_items twin
           ON twin.workspace_id = target AND twin.item_type = own.item_type
          AND twin.display_name = own.display_name
)
SELECT chain_id, stage_no, kind, source_text, min(nullif(target_text, '')) AS target_text,
       kind IN ('workspace', 'item') AS is_id
FROM offers
WHERE source_text <> ''
GROUP BY chain_id, stage_no, kind, source_text
QUALIFY kind <> 'item'
    OR NOT bool_or(kind = 'workspace') OVER (PARTITION BY chain_id, stage_no, source_text)
