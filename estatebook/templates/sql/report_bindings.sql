SELECT * EXCLUDE (item_id) FROM bound_reports WHERE item_id IS NULL
