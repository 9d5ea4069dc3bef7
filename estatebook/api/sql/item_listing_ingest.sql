SELECT request_id, list_pos, workspace_id, listed_at,
       if(json_type(entry, '$.id') = 'VARCHAR', entry ->> '$.id', NULL) AS item_id,
       if(json_type(entry, '$.type') = 'VARCHAR', entry ->> '$.type', NULL) AS item_type,
       if(json_type(entry, '$.displayName') = 'VARCHAR', entry ->> '$.displayName', NULL)
           AS display_name,
       if(json_type(entry, '$.description') = 'VARCHAR', entry ->> '$.description', NULL)
           AS description,
       if(json_type(entry, '$.folderId') = 'VARCHAR', entry ->> '$.folderId', NULL) AS folder_id
FROM page_entries
WHERE dataset = 'items'
