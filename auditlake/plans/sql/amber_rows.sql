-- uses: silver_findings
SELECT * FROM silver_findings WHERE finding_rag_status = 'Amber'
