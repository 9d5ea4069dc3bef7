-- Each deployment as it was last seen, with the last steps that were read of it.
WITH read_steps AS (
    SELECT operation_id, arg_max(steps, seen_at) AS steps
    FROM release_operations
    WHERE steps IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (operation_id) o.* EXCLUDE (steps), r.steps,
       list_filter(r.steps, lambda s: s.step_status = 'Succeeded'
                                  AND s.diff_state IN ('New', 'Different')) AS moves
FROM release_operations o LEFT JOIN read_steps r USING (operation_id)
ORDER BY seen_at DESC
