WITH files AS (
    SELECT DISTINCT item_id, workspace_id,
           regexp_extract_all(try(decode(file_bytes)), '(?m)^[ \t]*- ([^\s=]+)==(\S+)',
                              ['library', 'version']) AS pins
    FROM catalog_items JOIN written_files USING (item_id)
    WHERE item_type = 'Environment' AND file_path = 'Libraries/PublicLibraries/environment.yaml'
)
SELECT item_id AS environment_id, (generate_subscripts(pins, 1) - 1)::INT AS library_no,
       workspace_id, unnest(pins, recursive := true)
FROM files
