SELECT reference_id,
       CASE WHEN r.workspace_id IS NULL OR resolved_id IS NULL THEN 'unresolved'
            WHEN i.item_id IS NULL THEN 'not_found'
            WHEN NOT is_safe THEN 'refused'
            WHEN files IS NULL THEN 'no_files'
            ELSE 'exported' END AS outcome,
       i.item_id, item_path,
       if(outcome = 'exported', files, 0) AS file_count,
       if(outcome = 'exported', bytes, 0)::BIGINT AS total_bytes
FROM resolve_item_names r
LEFT JOIN placed_items i
       ON i.workspace_id = r.workspace_id AND i.item_id = resolved_id
      AND kind IN ('item', item_type)
LEFT JOIN (SELECT item_id, count(*) AS files, sum(size_bytes) AS bytes
           FROM written_files GROUP BY item_id) f ON f.item_id = i.item_id
WHERE kind <> 'folder'
