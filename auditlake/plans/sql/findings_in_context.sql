-- uses: silver_findings, audit_contexts
SELECT finding_id, contexts.*
FROM silver_findings JOIN (SELECT *, count(*) AS copies FROM audit_contexts GROUP BY ALL) AS contexts USING (audit_id)
