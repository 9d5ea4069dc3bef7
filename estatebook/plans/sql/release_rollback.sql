WITH touches AS (
    SELECT operation_id, step.target_item_id AS item_id, start_time, operation_status,
           bool_or(step.diff_state = 'New') AS was_created
    FROM (SELECT *, unnest(moves) AS step FROM last_operations)
    WHERE start_time IS NOT NULL AND step.target_item_id IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT *, lead(operation_id)
                  OVER (PARTITION BY item_id ORDER BY start_time, operation_id) AS superseded_by
    FROM touches
)
SELECT DISTINCT ON (operation_id, t.item_id) operation_id, t.item_id, superseded_by,
       CASE WHEN superseded_by IS NOT NULL THEN 'superseded'
            WHEN was_created THEN 'delete'
            WHEN backup_at IS NULL THEN 'no_backup'
            ELSE 'revert' END AS action,
       backup_at, file_count, total_bytes
FROM ordered t
LEFT JOIN sound_fetches b
       ON b.item_id = if(superseded_by IS NULL AND NOT was_created, t.item_id, NULL)
      AND backup_at < start_time
WHERE operation_status IN ('Failed', 'Undefined')
ORDER BY backup_at DESC
