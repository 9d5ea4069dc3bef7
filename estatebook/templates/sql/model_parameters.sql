SELECT * EXCLUDE (item_id) FROM model_values WHERE item_id IS NULL
