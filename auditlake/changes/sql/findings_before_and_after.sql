-- Both states in one table, told apart by the first character of the id.
-- uses: merged_updates
SELECT * REPLACE ('<' || finding_id AS finding_id) FROM findings
UNION ALL BY NAME
SELECT * REPLACE ('>' || finding_id AS finding_id) FROM merged_updates
