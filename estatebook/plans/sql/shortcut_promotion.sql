WITH offered AS (
    SELECT chain_id, stage_no, source, target, source_item_id, target_item_id,
           there.shortcuts AS present, unnest(own.shortcuts) AS s,
           (generate_subscripts(own.shortcuts, 1) - 1)::INT AS shortcut_no
    FROM stage_comparison c
    JOIN neighbouring_stages USING (chain_id, stage_no)
    JOIN standing_items own ON own.item_id = source_item_id
    LEFT JOIN standing_items there ON there.item_id = target_item_id
    WHERE c.item_type = 'Lakehouse'
), moved AS (
    SELECT *, coalesce(s.shortcut_path <> '' AND s.target_type <> '', false) AS is_valid,
           coalesce(s.target_type = 'OneLake' AND s.target_workspace_id = source, false) AS at_home,
           if(at_home, target, s.target_workspace_id) AS link_workspace_id,
           if(at_home,
              (SELECT min(twin.item_id)
               FROM catalog_items own JOIN standing_items twin USING (item_type, display_name)
               WHERE own.item_id = s.target_item_id AND own.workspace_id = source
                 AND twin.workspace_id = target),
              s.target_item_id) AS link_item_id,
           list_filter(present, lambda other: other.shortcut_path = s.shortcut_path)[1] AS first_there
    FROM offered
)
SELECT chain_id, stage_no, source_item_id AS source_lakehouse_id, shortcut_no,
       target_item_id AS target_lakehouse_id, s.shortcut_path, s.target_type, link_workspace_id,
       link_item_id, s.target_path, s.connection_id,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN shortcut_no > min(shortcut_no) OVER (
                PARTITION BY chain_id, stage_no, source_item_id, s.shortcut_path, is_valid)
            THEN 'duplicate'
            WHEN s.target_type = 'OneLake' AND NOT EXISTS (
                FROM catalog_items WHERE workspace_id = link_workspace_id AND item_id = link_item_id)
            THEN 'unresolved'
            WHEN first_there IS NULL THEN 'create'
            WHEN first_there IS NOT DISTINCT FROM struct_update(
                s, target_workspace_id := link_workspace_id, target_item_id := link_item_id)
            THEN 'keep'
            ELSE 'conflict' END AS action
FROM moved
