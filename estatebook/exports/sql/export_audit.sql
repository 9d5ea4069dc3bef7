WITH counted AS (
    SELECT item_id, workspace_id, item_type,
           CASE WHEN item_type = 'SQLEndpoint' THEN 'skipped_type'
                WHEN display_name IS NULL THEN 'unnamed'
                WHEN NOT is_safe THEN 'unsafe_name'
                WHEN item_id NOT IN (SELECT item_id FROM item_definitions) THEN 'no_definition'
                WHEN item_id NOT IN (SELECT item_id FROM unpack_definition_files)
                THEN 'empty_definition' END AS obstacle,
           (SELECT count(*) FROM export_all_items WHERE item_id = i.item_id) AS won,
           (SELECT count(*) FROM written_files WHERE item_id = i.item_id) AS offered,
           (SELECT count(*) FROM unpack_definition_files
            WHERE item_id = i.item_id AND verdict IN ('unsafe_path', 'bad_payload')) AS refused
    FROM placed_items i
)
SELECT item_id, workspace_id, item_type,
       coalesce(obstacle, if(offered > won OR refused > 0, 'incomplete', 'exported')) AS outcome,
       won AS files_written,
       if(obstacle IS NULL, offered - won, 0) AS files_lost,
       if(obstacle IS NULL, refused, 0) AS files_refused
FROM counted
