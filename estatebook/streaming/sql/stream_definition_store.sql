SELECT item_id, file_path, workspace_id, fetched_at, size_bytes, sha256
FROM fetched_files
WHERE is_current AND verdict = 'written'
