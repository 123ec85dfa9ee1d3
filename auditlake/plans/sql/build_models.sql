-- uses: gold_amber_findings, gold_entity_risk_evolution
SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count, width::BIGINT AS column_count, distinct_keys
FROM (
    SELECT 'silver_auditable_entities', count(*), 11, count(DISTINCT entity_id) FROM silver_auditable_entities
    UNION ALL SELECT 'silver_auditors', count(*), 8, count(DISTINCT auditor_id) FROM silver_auditors
    UNION ALL SELECT 'silver_audits', count(*), 14, count(DISTINCT audit_id) FROM silver_audits
    UNION ALL SELECT 'silver_findings', count(*), 20, count(DISTINCT finding_id) FROM silver_findings
    UNION ALL SELECT 'silver_audit_risks', count(*), 12, count(DISTINCT audit_risk_id) FROM silver_audit_risks
    UNION ALL SELECT 'silver_finding_risks', count(*), 12, count(DISTINCT finding_risk_id) FROM silver_finding_risks
    UNION ALL SELECT 'gold_amber_findings', count(*), 20, count(DISTINCT finding_id) FROM gold_amber_findings
    UNION ALL SELECT 'gold_entity_risk_evolution', count(*), 20, count(DISTINCT entity_id) FROM gold_entity_risk_evolution
) AS sizes(table_name, row_count, width, distinct_keys)
