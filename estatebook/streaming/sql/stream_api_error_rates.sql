SELECT dataset, date_trunc('hour', requested_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (NOT ok) AS failed_calls,
       count(*) FILTER (status_code = 429) AS throttled_calls,
       count(*) FILTER (landed_at > requested_at + INTERVAL 10 MINUTES) AS late_calls,
       failed_calls / calls AS failure_rate
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY dataset, hour_start
