-- The parameters of all models, in checkouts and deployed.
WITH matches AS (
    SELECT workspace_id, file_path, item_id,
           regexp_extract_all(text, 'expression\s+([\pL\pN_]+)\s*=\s*"([^"]*)"', ['name', 'value'])
           || regexp_extract_all(
               text, 'expression\s+([\pL\pN_]+)\s*=\s*(#[\pL\pN_]+\([^)]*\))', ['name', 'value'])
           || flatten(list_transform(
               regexp_extract_all(
                   text, 'Sql\.Database\s*\(\s*"([^"]+)"\s*,\s*"([^"]+)"\s*\)', ['one', 'two']),
               lambda m: [{name: 'ServerEndpoint', value: m.one},
                          {name: 'DatabaseId', value: m.two}])) AS pairs
    FROM main_texts
    WHERE item_type = 'SemanticModel'
), found AS (
    SELECT *, unnest(pairs, recursive := true), generate_subscripts(pairs, 1) AS place FROM matches
)
SELECT workspace_id, file_path, item_id, name AS parameter_name,
       last(value ORDER BY place) AS parameter_value,
       (row_number() OVER (PARTITION BY workspace_id, file_path, item_id
                           ORDER BY min(place)) - 1)::INT AS parameter_no
FROM found
WHERE value NOT LIKE '#{%}#'
GROUP BY workspace_id, file_path, item_id, name
