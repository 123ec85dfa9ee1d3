-- uses: projected_findings
SELECT * FROM projected_findings WHERE COLUMNS(['finding_id', 'audit_id', 'opened_date']) IS NOT NULL
