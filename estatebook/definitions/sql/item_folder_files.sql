-- Every checkout file once for each item folder above it.
WITH split AS (
    SELECT *, string_split(file_path, '/') AS segments FROM repo_files WHERE file_path LIKE 'src/%'
), placed AS (
    SELECT *, unnest(range(2, len(segments))) AS depth FROM split
)
SELECT workspace_id, file_bytes,
       array_to_string(segments[:depth], '/') AS item_path,
       regexp_extract(segments[depth], '\.([A-Za-z]+)$', 1) AS item_type,
       array_to_string(segments[depth + 1:], '/') AS relative_path,
       relative_path NOT LIKE '%/.pbi/localSettings.json'
           AND relative_path NOT LIKE '%/.pbi/cache.abf' AS is_packed
FROM placed
WHERE item_type IN ('Notebook', 'DataPipeline', 'Dataflow', 'SemanticModel', 'Report',
                    'VariableLibrary', 'Lakehouse', 'Warehouse', 'Environment', 'CopyJob')
