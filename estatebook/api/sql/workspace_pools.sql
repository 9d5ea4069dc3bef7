SELECT request_id, list_pos, workspace_id, listed_at,
       entry ->> '$.id' AS id, entry ->> '$.name' AS name, entry ->> '$.type' AS type,
       entry ->> '$.nodeSize' AS nodeSize,
       try_cast(entry ->> '$.autoScale.enabled' AS BOOLEAN) AS autoScale_enabled,
       try_cast(entry ->> '$.autoScale.minNodeCount' AS INT) AS autoScale_minNodeCount,
       try_cast(entry ->> '$.autoScale.maxNodeCount' AS INT) AS autoScale_maxNodeCount,
       try_cast(entry ->> '$.dynamicExecutorAllocation.enabled' AS BOOLEAN)
           AS dynamicExecutorAllocation_enabled,
       try_cast(entry ->> '$.dynamicExecutorAllocation.minExecutors' AS INT)
           AS dynamicExecutorAllocation_minExecutors,
       try_cast(entry ->> '$.dynamicExecutorAllocation.maxExecutors' AS INT)
           AS dynamicExecutorAllocation_maxExecutors
FROM latest_page_entries
WHERE dataset = 'pools'
