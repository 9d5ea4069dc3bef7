WITH objects AS (SELECT DISTINCT * FROM model_metadata)
SELECT t.model_id, t.object_id AS table_id, t.object_name AS table_name,
       max(p.refreshed_time) AS last_refreshed_at, count(*) AS partition_count,
       count(*) - count(p.refreshed_time) AS never_refreshed,
       (SELECT count(*) FROM item_dependencies
        WHERE link_kind = 'report_model' AND upstream_id = t.model_id) AS report_count
FROM objects t
JOIN objects p ON p.rowset = 'PARTITIONS' AND p.model_id = t.model_id AND p.table_id = t.object_id
WHERE t.rowset = 'TABLES'
GROUP BY t.model_id, t.object_id, t.object_name
HAVING last_refreshed_at IS NULL
    OR last_refreshed_at + INTERVAL 168 HOURS
       < (SELECT max(refreshed_time) FROM objects WHERE rowset = 'PARTITIONS')
