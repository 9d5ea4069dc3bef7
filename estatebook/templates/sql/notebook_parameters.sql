SELECT * EXCLUDE (item_id) FROM notebook_values WHERE item_id IS NULL
