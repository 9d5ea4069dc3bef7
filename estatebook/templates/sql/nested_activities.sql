-- The nested activities of all data-movement definitions, in checkouts and deployed.
WITH documents AS (
    SELECT *, try(json_extract(text, '$.properties.activities[*]')) AS activities
    FROM main_texts WHERE item_type = 'DataPipeline'
), parents AS (
    SELECT workspace_id, file_path, item_id, unnest(activities) AS parent,
           (generate_subscripts(activities, 1) - 1)::INT AS activity_index
    FROM documents
), children AS (
    SELECT * EXCLUDE (steps), unnest(steps) AS child,
           (generate_subscripts(steps, 1) - 1)::INT AS subactivity_index
    FROM (SELECT *, json_extract(parent, '$.typeProperties.activities[*]') AS steps FROM parents)
), described AS (
    SELECT *,
           json_extract(child, '$.typeProperties.source.datasetSettings') AS source,
           json_extract(child, '$.typeProperties.sink.datasetSettings.linkedService') AS sink,
           list_transform(
               [json_extract(parent, '$.name'), json_extract(child, '$.name'),
                json_extract(source, '$.typeProperties.database'),
                json_extract(source, '$.externalReferences.connection'),
                json_extract(sink, '$.name'),
                json_extract(sink, '$.properties.typeProperties.workspaceId'),
                json_extract(sink, '$.properties.typeProperties.artifactId')],
               lambda v: if(json_type(v) = 'VARCHAR', v ->> '$', NULL)) AS strings
    FROM children
)
SELECT workspace_id, file_path, item_id, activity_index, subactivity_index,
       strings[1] AS activity_name, strings[2] AS subactivity_name,
       strings[3] AS source_database, strings[4] AS source_connection, strings[5] AS sink_name,
       strings[6] AS sink_workspace_id, strings[7] AS sink_artifact_id,
       list_count(strings) = 7 AS is_complete
FROM described
