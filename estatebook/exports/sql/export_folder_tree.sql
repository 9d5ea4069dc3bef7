SELECT workspace_id, directory, directory || '/README.md' AS file_path,
       '# ' || directory AS heading, count(*) AS folder_count
FROM folder_descent
WHERE NOT list_has_any(string_split(directory, '/'), ['', '..'])
GROUP BY workspace_id, directory
