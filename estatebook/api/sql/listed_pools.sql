-- The pools in each workspace's latest listing.
SELECT workspace_id, list_pos,
       if(json_type(entry, '$.name') = 'VARCHAR', entry ->> '$.name', NULL) AS pool_name,
       if(json_type(entry, '$.id') = 'VARCHAR', entry ->> '$.id', NULL) AS pool_id,
       if(json_type(entry, '$.nodeSize') = 'VARCHAR', entry ->> '$.nodeSize', NULL) AS node_size,
       if(json_type(entry, '$.autoScale.maxNodeCount') LIKE '%BIGINT',
          try_cast(entry ->> '$.autoScale.maxNodeCount' AS INT), NULL) AS max_nodes,
       list_pos = min(list_pos) OVER (PARTITION BY workspace_id, pool_name) AS first_of_name
FROM latest_page_entries
WHERE dataset = 'pools'
