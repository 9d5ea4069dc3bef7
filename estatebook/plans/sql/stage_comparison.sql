WITH pairs AS (
    SELECT a.chain_id, a.stage_no, a.workspace_id AS source, b.workspace_id AS target
    FROM chain_stages a
    JOIN chain_stages b ON b.chain_id = a.chain_id AND b.stage_no = a.stage_no + 1
    WHERE a.workspace_id IS NOT NULL AND b.workspace_id IS NOT NULL
), standing AS (
    SELECT workspace_id, item_type, display_name, first(item_id ORDER BY list_pos, item_id) AS id
    FROM catalog_items
    WHERE display_name IS NOT NULL AND item_type <> 'SQLEndpoint'
    GROUP BY workspace_id, item_type, display_name
), matched AS (
    SELECT chain_id, stage_no, item_type, display_name, s.id AS source_item_id,
           t.id AS target_item_id
    FROM (SELECT * FROM pairs JOIN standing ON workspace_id = source) s
    FULL JOIN (SELECT * FROM pairs JOIN standing ON workspace_id = target) t
    USING (chain_id, stage_no, item_type, display_name)
), contents AS (
    SELECT item_id, list(file_path) AS paths, list(sha256 || file_path) AS versions
    FROM written_files WHERE file_path <> '.platform' GROUP BY item_id
)
SELECT matched.*,
       if(source_item_id IS NULL OR target_item_id IS NULL, NULL,
          list_unique(coalesce(s.paths, []) || coalesce(t.paths, []))
              - coalesce(len(list_intersect(s.versions, t.versions)), 0))::INT AS differing_files,
       CASE WHEN target_item_id IS NULL THEN 'only_source'
            WHEN source_item_id IS NULL THEN 'only_target'
            WHEN differing_files > 0 THEN 'different'
            ELSE 'same' END AS comparison
FROM matched
LEFT JOIN contents s ON s.item_id = source_item_id
LEFT JOIN contents t ON t.item_id = target_item_id
