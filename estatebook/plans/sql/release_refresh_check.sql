WITH deployed AS (
    SELECT DISTINCT operation_id, start_time AS began, end_time AS ended,
           unnest([s.target_item_id FOR s IN moves
                   IF s.item_type = 'SemanticModel' AND s.target_item_id IS NOT NULL]) AS model_id
    FROM last_operations
    WHERE end_time >= start_time
), runs AS (
    SELECT *, {'id': refresh_id, 'status': refresh_status, 'error': error_code} AS run
    FROM last_sightings
    WHERE refresh_status IN ('Completed', 'Failed') AND end_time >= start_time
), nearest AS (
    SELECT operation_id, model_id,
           first(run ORDER BY end_time DESC, refresh_id DESC) FILTER (end_time <= began) AS earlier,
           first(run ORDER BY start_time, refresh_id) FILTER (start_time >= ended) AS later
    FROM deployed LEFT JOIN runs USING (model_id)
    GROUP BY ALL
)
SELECT operation_id, model_id, earlier.id AS before_refresh_id, later.id AS after_refresh_id,
       CASE later.status
           WHEN 'Completed' THEN if(earlier.status = 'Failed', 'mended', 'healthy')
           WHEN 'Failed' THEN if(earlier.status = 'Completed', 'broken', 'failing')
           ELSE 'unverified' END AS verdict,
       later.error AS error_code
FROM nearest
