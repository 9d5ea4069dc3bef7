WITH stages AS (
    SELECT chain_id AS chain, stage_id, first(workspace_id ORDER BY stage_no) AS workspace_id
    FROM chain_stages
    GROUP BY ALL
)
SELECT operation_id, chain_id, source.workspace_id AS source_workspace_id,
       target.workspace_id AS target_workspace_id, performed_by, start_time,
       if(end_time >= start_time, date_diff('microsecond', start_time, end_time) / 1e6, NULL)
           AS seconds,
       CASE WHEN operation_status = 'Succeeded' THEN 'ok'
            WHEN operation_status IN ('Failed', 'Undefined') THEN 'failed'
            WHEN operation_status IN ('Running', 'NotStarted') THEN 'pending'
            ELSE 'unknown' END AS outcome,
       len(steps)::INT AS step_count,
       len([s FOR s IN moves IF s.diff_state = 'New'])::INT AS created_items,
       len([s FOR s IN moves IF s.diff_state = 'Different'])::INT AS updated_items,
       if(steps IS NULL, NULL, coalesce(list_aggregate(
           list_sort(list_distinct([s.source_item_id FOR s IN moves])), 'string_agg', ','), ''))
           AS moved_item_ids,
       len([s FOR s IN steps IF s.step_status = 'Failed'])::INT AS failed_steps,
       [s.error_code FOR s IN steps IF s.step_status = 'Failed' AND s.error_code IS NOT NULL][1]
           AS first_error
FROM last_operations
LEFT JOIN stages source ON source.chain = chain_id AND source.stage_id = source_stage_id
LEFT JOIN stages target ON target.chain = chain_id AND target.stage_id = target_stage_id
