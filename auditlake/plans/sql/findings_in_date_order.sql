-- uses: projected_findings
SELECT * FROM projected_findings WHERE opened_date IS NOT NULL AND (closed_date < opened_date) IS NOT TRUE
