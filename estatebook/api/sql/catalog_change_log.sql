WITH pairs AS (
    SELECT request_id, workspace_id, listed_at,
           lag(request_id) OVER (PARTITION BY workspace_id ORDER BY listed_at, request_id) AS before
    FROM pages_read
    WHERE dataset = 'items' AND NOT continues
    QUALIFY before IS NOT NULL
), mentions AS (
    SELECT * FROM item_listing_ingest
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, item_id ORDER BY list_pos DESC) = 1
), earlier AS (
    SELECT p.request_id, item_id, display_name, folder_id, description
    FROM pairs p JOIN mentions m ON m.request_id = p.before
), later AS (
    SELECT request_id, item_id, display_name, folder_id, description
    FROM pairs JOIN mentions USING (request_id)
), changes(request_id, item_id, change, old_value, new_value) AS (
    SELECT request_id, item_id, 'created', NULL, display_name
    FROM later ANTI JOIN earlier USING (request_id, item_id)
    UNION ALL
    SELECT request_id, item_id, 'deleted', display_name, NULL
    FROM earlier ANTI JOIN later USING (request_id, item_id)
    UNION ALL
    SELECT * FROM (
        SELECT request_id, item_id, unnest(['renamed', 'moved', 'described']),
               unnest([e.display_name, e.folder_id, e.description]) AS old_value,
               unnest([l.display_name, l.folder_id, l.description]) AS new_value
        FROM earlier e JOIN later l USING (request_id, item_id))
    WHERE old_value IS DISTINCT FROM new_value
)
SELECT request_id, item_id, change, workspace_id, listed_at, old_value, new_value
FROM changes JOIN pairs USING (request_id)
