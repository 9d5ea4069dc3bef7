WITH polls AS (
    SELECT *, if(json_type(document, '$.status') = 'VARCHAR', document ->> '$.status', 'Unknown')
                  AS status
    FROM parsed_calls
    WHERE dataset = 'operations' AND call_no BETWEEN 0 AND 10
), operations AS (
    SELECT request_id, count(*) AS calls, max(call_no) AS last_call,
           bool_or(call_no = 0 AND status NOT IN
               ('Succeeded', 'Failed', 'Undefined', 'Running', 'NotStarted')) AS bad_start,
           min(call_no) FILTER (status IN ('Succeeded', 'Failed', 'Undefined')) AS final_call
    FROM polls
    GROUP BY request_id
)
SELECT request_id, workspace_id,
       CASE WHEN bad_start THEN 'error'
            WHEN final_call IS NOT NULL THEN if(status = 'Succeeded', 'ok', 'failed')
            WHEN calls = 11 THEN 'retries_exceeded'
            ELSE 'pending' END AS outcome,
       status AS last_status, call_no AS polls, requested_at AS decided_at
FROM operations JOIN polls USING (request_id)
WHERE call_no = if(bad_start, 0, coalesce(final_call, last_call))
