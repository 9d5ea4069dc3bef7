-- The fetches that can serve as a backup: they have a file, and none that is refused.
SELECT item_id, fetched_at AS backup_at, count(file_bytes)::INT AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes
FROM fetched_files
GROUP BY ALL
HAVING bool_and(verdict IN ('written', 'overwritten'))
