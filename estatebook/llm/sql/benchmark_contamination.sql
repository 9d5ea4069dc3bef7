WITH
item_words AS (
    SELECT
        item_id::VARCHAR AS item_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_text,
        regexp_extract_all(lower_text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 13) AS width
    FROM benchmark
    WHERE len(words) > 0
),
item_runs AS (
    SELECT item_id, unnest([
        words[place + 1:place + width] FOR place IN range(len(words) - width + 1)
    ]) AS run
    FROM item_words
),
document_runs AS (
    SELECT doc_id, unnest([
        {'place': place, 'run': words[place + 1:place + width]}
        FOR place IN range(len(words) - width + 1)
    ], max_depth := 2)
    FROM document_words, (SELECT DISTINCT width FROM item_words)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS word
    FROM document_runs JOIN item_runs USING (run)
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
