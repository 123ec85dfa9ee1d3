-- uses: silver_finding_risks, silver_findings, silver_audits
SELECT finding_id, risk_id, risk_name, risk_category, risk_score, assessment_date, audit_id, entity_id
FROM silver_finding_risks JOIN silver_findings USING (finding_id) JOIN silver_audits USING (audit_id)
