-- Every id with each id that its links lead to, itself included if it lies on a loop.
WITH RECURSIVE reach(origin, id, hops) USING KEY (origin, id) AS (
    SELECT DISTINCT upstream_id, downstream_id, 1 FROM item_dependencies
    UNION ALL
    SELECT DISTINCT r.origin, downstream_id, r.hops + 1
    FROM reach r JOIN item_dependencies ON upstream_id = r.id
    ANTI JOIN recurring.reach seen ON seen.origin = r.origin AND seen.id = downstream_id
)
SELECT * FROM reach
