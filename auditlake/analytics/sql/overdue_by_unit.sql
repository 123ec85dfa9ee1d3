-- uses: silver_findings, audit_contexts, reporting_day
SELECT silver_findings.*, business_unit, (FROM reporting_day) - due_date AS days
FROM silver_findings JOIN (SELECT DISTINCT audit_id, business_unit FROM audit_contexts) USING (audit_id)
WHERE is_overdue
