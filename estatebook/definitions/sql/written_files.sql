-- The files that count in each item's current definition.
SELECT item_id, file_path, file_bytes, size_bytes, sha256
FROM fetched_files
WHERE is_current AND verdict = 'written'
