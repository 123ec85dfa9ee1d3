-- uses: silver_findings, silver_audits
SELECT finding_id, audit_id, finding_status, finding_rag_status, entity_id
FROM silver_findings JOIN (SELECT DISTINCT audit_id, entity_id FROM silver_audits) USING (audit_id)
WHERE entity_id IS NOT NULL
