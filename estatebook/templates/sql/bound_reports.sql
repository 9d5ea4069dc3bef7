-- The bindings of all reports, in checkouts and deployed.
WITH reports AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END::JSON AS document,
           list_transform(
               json_extract(document, ['$.datasetReference.byConnection.connectionString',
                                       '$.datasetReference.byConnection.pbiModelDatabaseName',
                                       '$.datasetReference.byPath.path']),
               lambda v: if(json_type(v) = 'VARCHAR', v ->> '$', NULL)) AS strings,
           strings[1] AS connection
    FROM main_texts WHERE item_type = 'Report'
)
SELECT workspace_id, file_path, item_id,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN connection IS NOT NULL THEN 'connection'
            WHEN strings[3] IS NOT NULL THEN 'path'
            ELSE 'none' END AS binding,
       string_split(string_split(connection, '/')[-1], ';')[1] AS workspace_name,
       regexp_extract_all(connection, '(?i)initial catalog=([^;]+)', 1)[1] AS model_name,
       if(connection IS NULL, NULL, coalesce(
           regexp_extract_all(connection, '(?i)semanticmodelid=([^;]+)', 1)[1], strings[2]))
           AS model_id
FROM reports
