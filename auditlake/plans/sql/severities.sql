-- uses: normalised_findings
SELECT finding_id, finding_severity_raw, finding_severity FROM normalised_findings
