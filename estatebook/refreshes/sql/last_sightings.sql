-- Each refresh once, as it was last seen.
SELECT *, min(seen_at) OVER (PARTITION BY refresh_id) AS first_seen_at
FROM refreshes
QUALIFY row_number() OVER (PARTITION BY refresh_id ORDER BY seen_at DESC) = 1
