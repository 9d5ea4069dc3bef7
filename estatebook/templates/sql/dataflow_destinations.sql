SELECT * EXCLUDE (item_id) FROM destination_sections WHERE item_id IS NULL
