-- uses: normalised_findings
SELECT finding_id, finding_status_raw, finding_status FROM normalised_findings
