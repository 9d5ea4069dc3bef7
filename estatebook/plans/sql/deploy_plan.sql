WITH named AS (
    SELECT workspace_id, item_path, item_type,
           any_value(if(json_type(name) = 'VARCHAR', name ->> '$', NULL)) AS display_name
    FROM (SELECT *, try(json_extract(
                     decode(if(relative_path = '.platform', file_bytes, NULL)),
                     '$.metadata.displayName')) AS name
          FROM item_folder_files)
    GROUP BY workspace_id, item_path, item_type
), deployed AS (
    SELECT workspace_id, item_type, display_name,
           first(item_id ORDER BY list_pos, item_id) AS item_id
    FROM catalog_items
    GROUP BY workspace_id, item_type, display_name
)
SELECT workspace_id, item_path, item_type,
       list_position(['Notebook', 'DataPipeline', 'Dataflow', 'SemanticModel', 'Report',
                      'VariableLibrary', 'Lakehouse', 'Warehouse', 'Environment', 'CopyJob'],
                     item_type) AS type_rank,
       display_name,
       CASE WHEN display_name IS NULL THEN 'skip'
            WHEN item_id IS NULL AND row_number() OVER (
                PARTITION BY workspace_id, item_type, display_name ORDER BY item_path) = 1
            THEN 'create'
            ELSE 'update' END AS action,
       item_id,
       string_split(regexp_replace(item_path, '/[^/]*$', ''), 'src/')[2] AS target_folder,
       row_number() OVER (PARTITION BY workspace_id ORDER BY type_rank, item_path)::INT AS step_no
FROM named LEFT JOIN deployed USING (workspace_id, item_type, display_name)
