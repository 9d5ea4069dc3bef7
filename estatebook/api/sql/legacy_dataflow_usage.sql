WITH latest AS (
    SELECT dataset, item_id AS dataflow_id, json_extract(document, '$.value[*]') AS elements
    FROM parsed_calls
    WHERE json_type(document, '$.value') = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY dataset, item_id ORDER BY requested_at DESC, request_id DESC, call_no DESC) = 1
), entries AS (
    SELECT *, unnest(elements) AS entry, generate_subscripts(elements, 1) AS place FROM latest
), runs AS (
    SELECT dataflow_id, len(elements)::INT AS run_count,
           len(list_filter(elements, lambda e: (e ->> '$.status') = 'Failed'))::INT AS failed_runs
    FROM latest WHERE dataset = 'legacy_transactions'
), last_runs AS (
    SELECT dataflow_id, entry ->> '$.startTime' AS last_start,
           if(json_type(entry, '$.status') = 'VARCHAR', entry ->> '$.status', NULL) AS last_status
    FROM entries
    WHERE dataset = 'legacy_transactions' AND json_type(entry, '$.startTime') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY dataflow_id ORDER BY last_start DESC, place) = 1
), sources AS (
    SELECT dataflow_id, len(elements)::INT AS source_count
    FROM latest WHERE dataset = 'legacy_datasources'
), server_lists AS (
    SELECT dataflow_id, string_agg(DISTINCT server, ',' ORDER BY server) AS servers
    FROM (SELECT *, entry ->> '$.connectionDetails.server' AS server FROM entries)
    WHERE dataset = 'legacy_datasources'
      AND json_type(entry, '$.connectionDetails.server') = 'VARCHAR'
    GROUP BY dataflow_id
)
SELECT workspace_id, dataflow_name, dataflow_id, run_count, failed_runs, last_start, last_status,
       source_count, if(source_count IS NULL, NULL, coalesce(servers, '')) AS servers
FROM legacy_dataflow_config
LEFT JOIN runs USING (dataflow_id)
LEFT JOIN last_runs USING (dataflow_id)
LEFT JOIN sources USING (dataflow_id)
LEFT JOIN server_lists USING (dataflow_id)
