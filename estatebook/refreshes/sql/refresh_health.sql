WITH runs AS (
    SELECT *, refresh_status = 'Failed' AS failed,
           bool_and(failed) OVER (PARTITION BY model_id ORDER BY start_time DESC, refresh_id DESC)
               AS in_streak,
           count(*) OVER (PARTITION BY model_id, failed, error_code) AS alike
    FROM last_sightings
    WHERE start_time IS NOT NULL AND refresh_status IN ('Completed', 'Failed')
)
SELECT model_id, count(*) AS finished, count(*) FILTER (failed) AS failures,
       failures / finished AS failure_rate, count(*) FILTER (in_streak) AS failing_streak,
       max(start_time) FILTER (NOT failed) AS last_success_at,
       avg(epoch(end_time - start_time)) FILTER (NOT failed AND end_time >= start_time)
           AS mean_seconds,
       first(error_code ORDER BY alike DESC, error_code) FILTER (failed AND error_code IS NOT NULL)
           AS top_error
FROM runs
GROUP BY model_id
