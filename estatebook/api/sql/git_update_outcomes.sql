WITH RECURSIVE states AS (
    SELECT request_id, call_no,
           CASE WHEN document IS NULL OR len(json_keys(document)) = 0 THEN 'unavailable'
                WHEN in_sync THEN 'synced'
                ELSE 'behind' END AS state
    FROM git_checks
), attempts(request_id, attempt, outcome, calls_read, updates_sent) AS (
    SELECT DISTINCT request_id, 0, NULL::VARCHAR, 0, 0 FROM states
    UNION ALL
    SELECT a.request_id, attempt + 1,
           CASE WHEN one.state IS NULL THEN 'pending'
                WHEN one.state = 'synced' THEN 'up_to_date'
                WHEN one.state = 'behind' AND two.state IS NULL THEN 'pending'
                WHEN two.state = 'synced' THEN 'updated'
                WHEN two.state = 'unavailable' THEN 'status_lost'
                WHEN attempt = 9 THEN 'retries_exceeded' END,
           calls_read + (one.state IS NOT NULL)::INT + (two.state IS NOT NULL)::INT,
           updates_sent + coalesce(one.state = 'behind', false)::INT
    FROM attempts a
    LEFT JOIN states one ON one.request_id = a.request_id AND one.call_no = calls_read
    LEFT JOIN states two ON two.request_id = a.request_id AND two.call_no = calls_read + 1
                        AND one.state = 'behind'
    WHERE outcome IS NULL
)
SELECT request_id, outcome, calls_read, updates_sent FROM attempts WHERE outcome IS NOT NULL
