SELECT workspace_id, item_path, item_type,
       count(*) FILTER (is_packed)::INT AS file_count,
       count(*) FILTER (NOT is_packed)::INT AS skipped_count,
       coalesce(sum(octet_length(file_bytes)) FILTER (is_packed), 0)::BIGINT AS total_bytes,
       to_json({parts: coalesce(
           list({path: relative_path, payload: to_base64(file_bytes), payloadType: 'InlineBase64'}
                ORDER BY relative_path) FILTER (is_packed),
           [])})::VARCHAR AS definition
FROM item_folder_files
GROUP BY workspace_id, item_path, item_type
