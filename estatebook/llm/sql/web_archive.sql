WITH digested AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY payload_digest) AS last_id,
        payload_bytes >= 1000 AND page_id < last_id AS is_revisit
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    IF(is_revisit, 'revisit', 'response') AS record_type,
    IF(is_revisit, last_id, NULL) AS refers_to
FROM digested
