-- uses: projected_findings
SELECT finding_id, COLUMNS('_date$') FROM projected_findings
