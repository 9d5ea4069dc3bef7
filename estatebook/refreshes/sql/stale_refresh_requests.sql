SELECT model_id, count(DISTINCT table_name) AS table_count
FROM stale_model_tables
WHERE table_name IS NOT NULL
GROUP BY model_id
