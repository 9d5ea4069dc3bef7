WITH objects AS (SELECT DISTINCT * FROM model_metadata)
SELECT p.model_id, p.object_id AS partition_id, t.object_name AS table_name,
       p.object_name AS partition_name, p.refreshed_time, p.modified_time,
       row_number() OVER (
           PARTITION BY p.model_id
           ORDER BY t.object_name NULLS LAST, p.object_name NULLS LAST,
                    p.refreshed_time DESC NULLS LAST, p.modified_time DESC NULLS LAST,
                    p.object_id)::INT AS sort_no
FROM objects p
LEFT JOIN objects t ON t.rowset = 'TABLES' AND t.model_id = p.model_id AND t.object_id = p.table_id
WHERE p.rowset = 'PARTITIONS'
