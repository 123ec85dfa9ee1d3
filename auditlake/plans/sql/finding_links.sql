-- uses: silver_findings, silver_finding_risks
SELECT finding_id, audit_id, finding_risk_id, risk_id, risk_name, risk_category, risk_score, assessment_date
FROM silver_findings LEFT JOIN silver_finding_risks USING (finding_id)
