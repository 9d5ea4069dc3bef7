-- The parameters of all notebooks, in checkouts and deployed.
WITH cells AS (
    SELECT workspace_id, file_path, item_id,
           regexp_extract(text,
                          '(?s)# PARAMETERS CELL \*+\s*\n(.*?)(# METADATA|# CELL|# MARKDOWN|$)',
                          1) AS cell
    FROM main_texts
    WHERE item_type = 'Notebook'
), searches AS (
    SELECT *, unnest(range(6)) AS pattern_no,
           unnest(['string', 'string', 'string', 'string', 'numeric', 'boolean']) AS parameter_type,
           unnest([
               regexp_extract_all(cell, '([\pL\pN_]+)\s*=\s*"([^"]*)"', ['name', 'value']),
               regexp_extract_all(cell, '([\pL\pN_]+)\s*=\s*f"([^"]*)"', ['name', 'value']),
               regexp_extract_all(cell, '([\pL\pN_]+)\s*=\s*''([^'']*)''', ['name', 'value']),
               regexp_extract_all(cell, '([\pL\pN_]+)\s*=\s*f''([^'']*)''', ['name', 'value']),
               regexp_extract_all(cell, '([\pL\pN_]+)\s*=\s*(\d+(?:\.\d+)?)', ['name', 'value']),
               regexp_extract_all(cell, '([\pL\pN_]+)\s*=\s*(True|False)', ['name', 'value'])
           ]) AS pairs
    FROM cells
)
SELECT workspace_id, file_path, item_id,
       (row_number() OVER (PARTITION BY workspace_id, file_path, item_id
                           ORDER BY pattern_no, place) - 1)::INT AS parameter_no,
       name AS variable_name, value AS variable_value, parameter_type
FROM (SELECT *, unnest(pairs, recursive := true), generate_subscripts(pairs, 1) AS place
      FROM searches)
WHERE NOT regexp_matches(value, '\{[^}]+\}')
