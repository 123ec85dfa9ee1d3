-- uses: stamped_findings
SELECT * FROM stamped_findings
