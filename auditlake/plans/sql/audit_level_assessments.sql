-- uses: silver_audit_risks, silver_audits
SELECT audit_id, risk_id, risk_name, risk_category, risk_score, assessment_date, entity_id
FROM silver_audit_risks JOIN silver_audits USING (audit_id)
