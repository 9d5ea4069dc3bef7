SELECT * EXCLUDE (item_id) FROM nested_activities WHERE item_id IS NULL
