-- The elements of the pages that are read, numbered across pages.
SELECT dataset, request_id, workspace_id, listed_at, entry,
       row_number() OVER (PARTITION BY dataset, request_id ORDER BY call_no, place) - 1 AS list_pos
FROM (SELECT *, unnest(elements) AS entry, generate_subscripts(elements, 1) AS place
      FROM pages_read)
