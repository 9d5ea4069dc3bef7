SELECT request_id, list_pos, workspace_id, item_id, item_type, display_name FROM item_listing_ingest
