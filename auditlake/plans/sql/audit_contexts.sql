-- uses: silver_audits, silver_auditable_entities, silver_auditors
SELECT audit_id, audit_name, audit_status, audit_rating, entity_id, entity_name, business_unit, region,
    auditor_name AS lead_auditor_name
FROM silver_audits JOIN silver_auditable_entities USING (entity_id)
LEFT JOIN silver_auditors ON auditor_id = lead_auditor_id
