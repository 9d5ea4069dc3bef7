WITH settings AS (
    SELECT item_id AS environment_id, workspace_id,
           if(json_type(document, '$.instancePool.name') = 'VARCHAR',
              document ->> '$.instancePool.name', NULL) AS pool_name,
           if(json_type(document, '$.driverCores') LIKE '%BIGINT',
              try_cast(document ->> '$.driverCores' AS INT), NULL) AS cores,
           if(json_type(document, '$.driverMemory') = 'VARCHAR',
              document ->> '$.driverMemory', NULL) AS memory
    FROM parsed_calls
    WHERE dataset = 'environment_compute' AND document IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY requested_at DESC, request_id DESC, call_no DESC) = 1
)
SELECT s.*, pool_id, node_size, max_nodes
FROM settings s
LEFT JOIN listed_pools p
       ON p.workspace_id = s.workspace_id AND p.pool_name = s.pool_name AND first_of_name
