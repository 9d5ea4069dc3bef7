WITH artifacts AS (
    SELECT workspace_id, string_split(item_path, '/')[2:] AS segments
    FROM item_folder_files
    WHERE item_type NOT IN ('VariableLibrary', 'Environment', 'CopyJob')
), needed AS (
    SELECT DISTINCT workspace_id, segments[:size] AS names,
           array_to_string(segments[:size], '/') AS folder_path
    FROM (SELECT *, unnest(range(1, len(segments))) AS size FROM artifacts)
), existing AS (
    SELECT workspace_id, folder_path, first(folder_id ORDER BY list_pos, folder_id) AS folder_id
    FROM folder_descent JOIN folders USING (workspace_id, folder_id)
    GROUP BY workspace_id, folder_path
)
SELECT workspace_id, folder_path, names[-1] AS folder_name, (len(names) - 1)::INT AS depth,
       coalesce(array_to_string(names[:-2], '/'), '') AS parent_path, names[-2] AS parent_name,
       folder_id, if(folder_id IS NULL, 'create', 'keep') AS action
FROM needed LEFT JOIN existing USING (workspace_id, folder_path)
