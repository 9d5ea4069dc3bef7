WITH versions AS (
    SELECT item_id, list_reverse_sort(list(DISTINCT fetched_at)) AS times,
           times[1] AS latest_at, coalesce(times[2], times[1]) AS base_at
    FROM item_definitions
    GROUP BY item_id
), matched AS (
    SELECT workspace_id, max(item_path) AS item_path, item_id, latest_at, base_at
    FROM deploy_plan JOIN versions USING (item_id)
    WHERE (item_id, latest_at) IN (SELECT (item_id, backup_at) FROM sound_fetches)
      AND (item_id, base_at) IN (SELECT (item_id, backup_at) FROM sound_fetches)
    GROUP BY ALL
), fetched AS (
    SELECT item_id, file_path AS relative_path,
           any_value(file_bytes) FILTER (fetched_at = base_at) AS base,
           any_value(file_bytes) FILTER (fetched_at = latest_at) AS theirs
    FROM matched JOIN fetched_files USING (item_id)
    WHERE verdict = 'written'
    GROUP BY ALL
), local_files AS (
    SELECT item_id, relative_path, file_bytes AS ours
    FROM matched JOIN item_folder_files USING (workspace_id, item_path)
    WHERE is_packed
)
SELECT workspace_id, item_path, relative_path, item_id,
       CASE WHEN ours IS NOT DISTINCT FROM base THEN NULL WHEN base IS NULL THEN 'added'
            WHEN ours IS NULL THEN 'removed' ELSE 'changed' END AS checkout_change,
       CASE WHEN theirs IS NOT DISTINCT FROM base THEN NULL WHEN base IS NULL THEN 'added'
            WHEN theirs IS NULL THEN 'removed' ELSE 'changed' END AS workspace_change,
       CASE WHEN workspace_change IS NULL THEN 'take_checkout'
            WHEN checkout_change IS NULL THEN 'keep_workspace'
            ELSE 'conflict' END AS outcome
FROM fetched FULL JOIN local_files USING (item_id, relative_path) JOIN matched USING (item_id)
WHERE ours IS DISTINCT FROM theirs
