SELECT workspace_id, item_path || '/' || f.file_path AS file_path, item_id, size_bytes, sha256
FROM placed_items JOIN written_files f USING (item_id)
WHERE is_safe AND item_type <> 'SQLEndpoint'
QUALIFY row_number() OVER (PARTITION BY workspace_id, item_path || '/' || f.file_path
                           ORDER BY list_pos DESC, item_id DESC) = 1
