-- uses: silver_findings
SELECT DISTINCT ON (finding_id) *, count(*) OVER (PARTITION BY finding_id) AS source_rows
FROM silver_findings
ORDER BY updated_date DESC NULLS LAST, COLUMNS(* EXCLUDE (updated_date)) DESC NULLS LAST
