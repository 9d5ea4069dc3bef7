-- The main files in checkouts (item_id is null) and of deployed items. text is null unless UTF-8.
WITH kinds(item_type, main_file) AS (
    VALUES ('SemanticModel', 'definition/expressions.tmdl'), ('Notebook', 'notebook-content.py'),
           ('DataPipeline', 'pipeline-content.json'), ('Dataflow', 'mashup.pq'),
           ('Report', 'definition.pbir')
)
SELECT workspace_id, file_path, NULL AS item_id, item_type, try(decode(file_bytes)) AS text
FROM repo_files JOIN kinds ON ends_with(file_path, '.' || item_type || '/' || main_file)
UNION
SELECT workspace_id, file_path, item_id, item_type, try(decode(file_bytes))
FROM catalog_items JOIN kinds USING (item_type) JOIN written_files USING (item_id)
WHERE file_path = main_file
