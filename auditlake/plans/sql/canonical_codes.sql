-- uses: projected_findings
SELECT finding_id, COLUMNS('_raw$') FROM projected_findings
