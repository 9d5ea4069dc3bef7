SELECT item_id, file_no, workspace_id, file_path, verdict, size_bytes, sha256
FROM fetched_files
WHERE is_current
