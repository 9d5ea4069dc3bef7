-- The calls that asked for a workspace's git status.
SELECT *,
       if(json_type(document, '$.remoteCommitHash') = 'VARCHAR',
          nullif(document ->> '$.remoteCommitHash', ''), NULL) AS remote_commit,
       if(json_type(document, '$.workspaceHead') = 'VARCHAR',
          nullif(document ->> '$.workspaceHead', ''), NULL) AS workspace_head,
       coalesce(remote_commit = workspace_head, false) AS in_sync
FROM parsed_calls
WHERE dataset = 'git_status'
