WITH RECURSIVE linked AS (
    SELECT s.*,
           (SELECT min(t.shortcut_no) FROM typed_shortcuts t
            WHERE s.artifact_type = 'Lakehouse'
              AND t.lakehouse_id = s.target_item_id AND t.shortcut_path = s.target_path) AS next_no
    FROM typed_shortcuts s
), traced AS (
    SELECT lakehouse_id, shortcut_no,
           CASE WHEN target_type IS DISTINCT FROM 'OneLake' THEN 'external'
                WHEN artifact_type IS NULL THEN 'missing'
                ELSE 'item' END AS origin,
           1 AS hops, target_item_id AS origin_item_id, target_path AS origin_path,
           connection_id AS origin_connection_id
    FROM linked WHERE next_no IS NULL
    UNION ALL
    SELECT l.lakehouse_id, l.shortcut_no, origin, hops + 1, origin_item_id, origin_path,
           origin_connection_id
    FROM traced t JOIN linked l ON l.target_item_id = t.lakehouse_id AND l.next_no = t.shortcut_no
)
SELECT lakehouse_id, shortcut_no, coalesce(origin, 'loop') AS origin, hops, origin_item_id,
       origin_path, origin_connection_id
FROM typed_shortcuts LEFT JOIN traced USING (lakehouse_id, shortcut_no)
