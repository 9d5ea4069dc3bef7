WITH libraries AS (
    SELECT workspace_id, item_path, count(*)::INT AS library_count,
           E'dependencies:\n  - pip:' || string_agg(
               E'\n      - ' || parameter_name || '==' || parameter_value, '' ORDER BY list_pos)
               AS library_file
    FROM parameter_values
    WHERE parameter_type = 'library' AND parameter_value IS NOT NULL
    GROUP BY workspace_id, item_path
)
SELECT workspace_id, item_path, library_count, library_file,
       bool_or(is_library_file) AS replaced_existing,
       (1 + count(*) FILTER (is_packed AND NOT is_library_file))::INT AS file_count
FROM (SELECT *, relative_path = 'Libraries/PublicLibraries/environment.yaml' AS is_library_file
      FROM item_folder_files WHERE item_type = 'Environment')
JOIN libraries USING (workspace_id, item_path)
GROUP BY ALL
