SELECT a.chain_id, a.stage_no, a.workspace_id AS source, b.workspace_id AS target
FROM chain_stages a
JOIN chain_stages b ON b.chain_id = a.chain_id AND b.stage_no = a.stage_no + 1
WHERE a.workspace_id IS NOT NULL AND b.workspace_id IS NOT NULL
