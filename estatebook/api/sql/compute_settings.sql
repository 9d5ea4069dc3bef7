WITH settings AS (
    SELECT workspace_id,
           if(json_type(document, '$.pool.defaultPool.name') = 'VARCHAR',
              document ->> '$.pool.defaultPool.name', NULL) AS default_pool_name,
           if(json_type(document, '$.environment.runtimeVersion') = 'VARCHAR',
              document ->> '$.environment.runtimeVersion', NULL) AS runtime_version,
           if(json_type(document, '$.job.sessionTimeoutInMinutes') LIKE '%BIGINT',
              try_cast(document ->> '$.job.sessionTimeoutInMinutes' AS INT), NULL)
               AS session_timeout_minutes
    FROM parsed_calls
    WHERE dataset = 'compute_settings' AND document IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id ORDER BY requested_at DESC, request_id DESC, call_no DESC) = 1
)
SELECT s.*,
       (SELECT count(*) FROM listed_pools WHERE workspace_id = s.workspace_id)::INT AS pool_count,
       pool_id, node_size, max_nodes
FROM settings s
LEFT JOIN listed_pools p
       ON p.workspace_id = s.workspace_id AND pool_name = default_pool_name AND first_of_name
