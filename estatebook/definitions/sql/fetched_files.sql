-- Every file of every fetch once, with its verdict and, if written, its bytes.
WITH listed AS (
    SELECT item_id, workspace_id, fetched_at, is_current, unnest(definition_files) AS file,
           (generate_subscripts(definition_files, 1) - 1)::INT AS file_no
    FROM (SELECT DISTINCT *, fetched_at = max(fetched_at) OVER (PARTITION BY item_id) AS is_current
          FROM item_definitions)
), checked AS (
    SELECT *, file.file_path AS file_path,
           CASE WHEN coalesce(list_has_any(string_split(file.file_path, '/'), ['', '..']), true)
                THEN 'unsafe_path'
                WHEN NOT coalesce(regexp_full_match(
                    file.payload, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'),
                    false)
                THEN 'bad_payload' END AS refusal
    FROM listed
), judged AS (
    SELECT *, coalesce(refusal, if(
               file_no = max(file_no) OVER (PARTITION BY item_id, fetched_at, file_path, refusal),
               'written', 'overwritten')) AS verdict
    FROM checked
)
SELECT item_id, workspace_id, fetched_at, is_current, file_no, file_path, verdict,
       from_base64(if(verdict = 'written', file.payload, NULL)) AS file_bytes,
       octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM judged
