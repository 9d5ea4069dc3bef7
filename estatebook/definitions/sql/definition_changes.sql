WITH pairs AS (
    SELECT *, lag(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) AS previous_fetched_at
    FROM (SELECT DISTINCT item_id, fetched_at FROM item_definitions WHERE len(definition_files) > 0)
    QUALIFY previous_fetched_at IS NOT NULL
), earlier AS (
    SELECT p.*, file_path, file_bytes
    FROM pairs p
    JOIN fetched_files f ON f.item_id = p.item_id AND f.fetched_at = previous_fetched_at
    WHERE verdict = 'written'
), later AS (
    SELECT p.*, file_path, file_bytes
    FROM pairs p JOIN fetched_files USING (item_id, fetched_at)
    WHERE verdict = 'written'
)
SELECT item_id, fetched_at, file_path, previous_fetched_at,
       CASE WHEN e.file_bytes IS NULL THEN 'added'
            WHEN l.file_bytes IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       octet_length(e.file_bytes) AS old_bytes, octet_length(l.file_bytes) AS new_bytes
FROM earlier e FULL JOIN later l USING (item_id, fetched_at, previous_fetched_at, file_path)
WHERE e.file_bytes IS DISTINCT FROM l.file_bytes
