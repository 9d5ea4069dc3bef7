SELECT refresh_id, model_id, refresh_status, start_time, end_time, error_code, first_seen_at,
       seen_at AS last_seen_at
FROM last_sightings
