-- The references, with their two texts repeated where those are UUIDs.
WITH uuids AS (
    SELECT text
    FROM (SELECT DISTINCT unnest([scope_text, reference_text]) AS text FROM name_references)
    WHERE regexp_full_match(
        replace(trim(replace(replace(text, 'urn:', ''), 'uuid:', ''), '{}'), '-', ''),
        '[0-9a-fA-F]{32}')
)
SELECT r.*, s.text AS scope_uuid, t.text AS reference_uuid
FROM name_references r
LEFT JOIN uuids s ON s.text = scope_text
LEFT JOIN uuids t ON t.text = reference_text
