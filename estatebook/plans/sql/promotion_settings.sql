WITH single AS (
    SELECT item_id, parameter_name, min(parameter_value) AS value
    FROM capture_release_settings
    GROUP BY ALL
    HAVING count(DISTINCT parameter_value) = 1
), offers AS (
    SELECT chain_id, stage_no, source_item_id, own.parameter_name, own.value AS source_value,
           there.value AS deployed,
           (SELECT arg_min(parameter_value,
                           if(c.item_type IN ('SemanticModel', 'DataPipeline'), -list_pos, list_pos))
            FROM parameter_values v
            WHERE v.workspace_id = target AND v.item_path = 'src/' || p.item_path
              AND v.parameter_name = own.parameter_name AND parameter_value IS NOT NULL) AS setting
    FROM stage_comparison c
    JOIN neighbouring_stages USING (chain_id, stage_no)
    JOIN single own ON own.item_id = source_item_id
    JOIN item_paths p ON p.item_id = coalesce(target_item_id, source_item_id)
    LEFT JOIN single there
           ON there.item_id = target_item_id AND there.parameter_name = own.parameter_name
), harmless AS (
    SELECT chain_id, stage_no, list(text) AS texts
    FROM (SELECT DISTINCT chain_id, stage_no, unnest([setting, deployed, source_value]) AS text
          FROM offers) o
    WHERE text IS NOT NULL AND NOT EXISTS (
        FROM foreign_texts f
        WHERE f.chain_id = o.chain_id AND f.stage_no = o.stage_no
          AND if(is_id,
                 source_text IN regexp_extract_all(
                     lower(text), '[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}'),
                 contains(text, source_text)))
    GROUP BY ALL
), decided AS (
    SELECT *, CASE WHEN setting IN texts THEN [setting, 'setting']
                   WHEN deployed IN texts AND source_value IN texts THEN [deployed, 'deployed']
                   ELSE [source_value, 'source'] END AS choice
    FROM offers LEFT JOIN harmless USING (chain_id, stage_no)
)
SELECT chain_id, stage_no, source_item_id, parameter_name, source_value, choice[1] AS target_value,
       choice[2] AS origin
FROM decided
