-- The good pages before which every page is there, good and has a token.
WITH pages AS (
    SELECT *, coalesce((document ->> '$.continuationToken') <> '', false) AS continues
    FROM parsed_calls
    WHERE dataset IN ('items', 'pools', 'legacy_dataflows') AND call_no >= 0
)
SELECT page.dataset, page.request_id, page.call_no, page.continues,
       head.workspace_id, head.requested_at AS listed_at,
       json_extract(page.document, '$.value[*]') AS elements
FROM pages page
JOIN pages head USING (dataset, request_id)
WHERE head.call_no = 0
  AND page.document IS NOT NULL
  AND page.call_no = (
      SELECT count(*) FROM pages earlier
      WHERE earlier.dataset = page.dataset AND earlier.request_id = page.request_id
        AND earlier.call_no < page.call_no AND earlier.continues)
