WITH initial AS (
    SELECT DISTINCT workspace_id, item_id, item_type, display_name, description, folder_id
    FROM catalog_items
), last_mentions AS (
    SELECT *
    FROM (SELECT * FROM initial
          UNION ALL BY NAME
          SELECT * FROM item_listing_ingest WHERE item_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, item_id
        ORDER BY listed_at DESC NULLS LAST, request_id DESC, list_pos DESC) = 1
)
SELECT m.workspace_id, m.item_id, m.item_type, m.display_name, m.description, m.folder_id,
       CASE WHEN i.item_id IS NULL THEN 'inserted'
            WHEN [m.item_type, m.display_name, m.description, m.folder_id]
                 IS DISTINCT FROM [i.item_type, i.display_name, i.description, i.folder_id]
            THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM last_mentions m
LEFT JOIN initial i ON i.workspace_id = m.workspace_id AND i.item_id = m.item_id
WHERE NOT EXISTS (
    SELECT 1 FROM pages_read p
    WHERE p.dataset = 'items' AND NOT p.continues AND p.workspace_id = m.workspace_id
      AND (m.listed_at IS NULL OR (p.listed_at, p.request_id) > (m.listed_at, m.request_id)))
