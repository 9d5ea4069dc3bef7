WITH
phrases (phrase, label) AS (
    VALUES
        (['gnu', 'general', 'public', 'license'], 'gpl'),
        (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'),
        (['mit', 'license'], 'mit')
),
mentions AS (
    SELECT doc_id, label, unnest([
        place FOR place IN range(len(words)) IF words[place + 1:place + len(phrase)] = phrase
    ]) AS place
    FROM document_words, phrases
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM document_words LEFT JOIN mentions USING (doc_id)
GROUP BY ALL
