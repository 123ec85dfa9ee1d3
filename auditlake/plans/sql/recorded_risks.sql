-- uses: silver_audit_risks, silver_finding_risks
SELECT 'audit' AS assessment_level, * FROM silver_audit_risks
UNION ALL BY NAME
SELECT 'finding' AS assessment_level, * FROM silver_finding_risks
