-- uses: projected_findings
SELECT finding_id, finding_title, finding_description, owner FROM projected_findings
