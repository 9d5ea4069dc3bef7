SELECT dataset, request_id,
       CASE WHEN count(continues) = 0 THEN 'failed'
            WHEN bool_and(continues) THEN 'partial'
            ELSE 'complete' END AS outcome,
       count(continues)::INT AS pages_read,
       (count(*) - count(continues))::INT AS pages_unused,
       coalesce(sum(len(elements)), 0)::BIGINT AS entries
FROM parsed_calls
LEFT JOIN pages_read USING (dataset, request_id, call_no)
WHERE dataset IN ('items', 'pools', 'legacy_dataflows')
GROUP BY dataset, request_id
