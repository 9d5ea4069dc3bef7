-- The entries of each workspace's latest request of which a page is read.
SELECT * FROM page_entries
WHERE (dataset, request_id) IN (
    SELECT dataset, request_id FROM pages_read
    QUALIFY row_number() OVER (
        PARTITION BY dataset, workspace_id ORDER BY listed_at DESC, request_id DESC) = 1)
