WITH models AS (
    SELECT * FROM placed_items SEMI JOIN valid_semantic_models USING (item_id) WHERE is_safe
), won AS (
    SELECT item_id, size_bytes
    FROM models JOIN written_files USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY workspace_id, item_path || '/' || file_path
                               ORDER BY list_pos DESC, item_id DESC) = 1
)
SELECT workspace_id, item_path, count(DISTINCT item_id) AS model_count,
       count(size_bytes) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM models LEFT JOIN won USING (item_id)
GROUP BY workspace_id, item_path
