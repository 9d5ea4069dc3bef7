SELECT DISTINCT folder_id, workspace_id,
       CASE is_orphan WHEN true THEN 'orphan' WHEN false THEN 'rooted' ELSE 'loop' END
           AS tree_state,
       folder_path, (len(ids) - 1)::INT AS depth, ids[1] AS top_folder_id
FROM folders LEFT JOIN folder_descent USING (folder_id, workspace_id)
