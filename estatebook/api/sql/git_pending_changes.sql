WITH last_checks AS (
    SELECT * FROM git_checks
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id ORDER BY requested_at DESC, request_id DESC, call_no DESC) = 1
)
SELECT workspace_id, requested_at AS checked_at,
       if(json_type(c, '$.itemMetadata.itemType') = 'VARCHAR',
          c ->> '$.itemMetadata.itemType', NULL) AS item_type,
       if(json_type(c, '$.remoteChange') = 'VARCHAR', c ->> '$.remoteChange', NULL)
           AS remote_change,
       if(json_type(c, '$.workspaceChange') = 'VARCHAR', c ->> '$.workspaceChange', NULL)
           AS workspace_change,
       count(*) AS item_count
FROM (SELECT *, unnest(json_extract(document, '$.changes[*]')) AS c FROM last_checks)
GROUP BY ALL
