WITH checks AS (
    SELECT *, row_number() OVER backwards AS age, bool_or(in_sync) OVER backwards AS synced_since
    FROM git_checks
    WHERE document IS NOT NULL
    WINDOW backwards AS (
        PARTITION BY workspace_id ORDER BY requested_at DESC, request_id DESC, call_no DESC)
)
SELECT workspace_id, requested_at AS checked_at, remote_commit, workspace_head, in_sync,
       min(requested_at) FILTER (NOT synced_since) OVER (PARTITION BY workspace_id) AS behind_since,
       count(*) OVER (PARTITION BY workspace_id) AS checks
FROM checks
QUALIFY age = 1
