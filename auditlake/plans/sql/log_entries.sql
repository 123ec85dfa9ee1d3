SELECT 'batch-0001' AS batch_id, '2024-12-31T00:00:00' AS load_timestamp, *, 'SUCCESS' AS status
FROM (
    SELECT 'auditable_entities' AS source, count(*) AS rows_received FROM auditable_entities
    UNION ALL SELECT 'auditors', count(*) FROM auditors
    UNION ALL SELECT 'audits', count(*) FROM audits
    UNION ALL SELECT 'findings', count(*) FROM findings
    UNION ALL SELECT 'audit_risks', count(*) FROM audit_risks
    UNION ALL SELECT 'finding_risks', count(*) FROM finding_risks
)
