-- uses: normalised_findings
SELECT finding_id, finding_rag_status_raw, finding_rag_status FROM normalised_findings
