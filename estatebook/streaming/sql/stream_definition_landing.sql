SELECT workspace_id, count(*) AS fetches FROM item_definitions GROUP BY ALL
