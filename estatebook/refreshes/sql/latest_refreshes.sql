SELECT model_id,
       row_number() OVER (
           PARTITION BY model_id ORDER BY start_time DESC NULLS LAST, refresh_id)::INT AS recency,
       refresh_id, refresh_type, start_time, end_time, refresh_status, error_code
FROM last_sightings
QUALIFY recency <= 5
