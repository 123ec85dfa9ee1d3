-- uses: silver_findings
SELECT child_column, key_value,
    CASE WHEN key_value IS NULL THEN 'null_key'
        WHEN child_column = 'finding_risks.finding_id' AND key_value IN (SELECT finding_id FROM findings)
            THEN 'parent_rejected'
        ELSE 'parent_missing' END AS cause,
    count(*) AS child_rows
FROM (
    SELECT 'audits.entity_id', entity_id FROM audits ANTI JOIN auditable_entities USING (entity_id)
    UNION ALL SELECT 'audits.lead_auditor_id', lead_auditor_id FROM audits ANTI JOIN auditors ON lead_auditor_id = auditor_id
    UNION ALL SELECT 'findings.audit_id', audit_id FROM findings ANTI JOIN audits USING (audit_id)
    UNION ALL SELECT 'audit_risks.audit_id', audit_id FROM audit_risks ANTI JOIN audits USING (audit_id)
    UNION ALL SELECT 'finding_risks.finding_id', finding_id FROM finding_risks ANTI JOIN silver_findings USING (finding_id)
) AS broken(child_column, key_value)
GROUP BY child_column, key_value
