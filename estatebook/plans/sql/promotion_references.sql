WITH texts AS (
    SELECT item_id AS source_item_id, try(decode(file_bytes)) AS text,
           regexp_extract_all(lower(text), '[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}') AS ids
    FROM written_files
)
SELECT chain_id, stage_no, source_item_id, kind, source_text,
       sum(if(is_id, len(list_filter(ids, lambda id: id = source_text)),
              len(string_split(text, source_text)) - 1))::INT AS occurrences,
       target_text
FROM stage_comparison
JOIN texts USING (source_item_id)
JOIN foreign_texts USING (chain_id, stage_no)
GROUP BY ALL
HAVING occurrences > 0
