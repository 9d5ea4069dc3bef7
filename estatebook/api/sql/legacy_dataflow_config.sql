SELECT workspace_id, entry ->> '$.name' AS dataflow_name, entry ->> '$.objectId' AS dataflow_id,
       if(json_type(entry, '$.description') = 'VARCHAR', entry ->> '$.description', NULL)
           AS description,
       '' AS folder_id
FROM latest_page_entries
WHERE dataset = 'legacy_dataflows'
  AND json_type(entry, '$.name') = 'VARCHAR' AND json_type(entry, '$.objectId') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY workspace_id, dataflow_name ORDER BY list_pos DESC) = 1
