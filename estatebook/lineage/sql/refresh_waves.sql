WITH RECURSIVE ids AS (
    SELECT DISTINCT unnest([upstream_id, downstream_id]) AS item_id FROM item_dependencies
), stuck AS (
    SELECT id FROM reached_pairs WHERE origin IN (SELECT id FROM reached_pairs WHERE id = origin)
), chains(item_id, length) AS (
    SELECT item_id, 0 FROM ids WHERE item_id NOT IN (SELECT id FROM stuck)
    UNION
    SELECT downstream_id, length + 1
    FROM chains JOIN item_dependencies ON upstream_id = item_id
    WHERE downstream_id NOT IN (SELECT id FROM stuck)
)
SELECT item_id, any_value(item_type) AS item_type, max(length) AS wave,
       max(length) IS NULL AS blocked,
       (SELECT count(DISTINCT upstream_id) FROM item_dependencies WHERE downstream_id = item_id)
           AS upstream_count
FROM ids LEFT JOIN chains USING (item_id) LEFT JOIN catalog_items USING (item_id)
GROUP BY item_id
