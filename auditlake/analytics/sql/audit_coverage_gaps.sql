-- uses: silver_auditable_entities, silver_audits, risk_assessments, reporting_day
SELECT entity_id,
    max(actual_end_date) FILTER (audit_status = 'Completed' AND actual_end_date <= as_of) AS last_audited,
    as_of - last_audited AS days_since_audit,
    count(*) FILTER (audit_status IN ('Planned', 'In Progress')) > 0 AS audit_in_hand,
    (SELECT count(DISTINCT risk_id) FROM risk_assessments r WHERE r.entity_id = active.entity_id AND risk_score >= 8)
        AS high_risk_count
FROM (
    SELECT DISTINCT entity_id, as_of FROM silver_auditable_entities, reporting_day
    WHERE status = 'Active' AND entity_id IS NOT NULL
) AS active LEFT JOIN silver_audits USING (entity_id)
GROUP BY active.entity_id, as_of HAVING coalesce(days_since_audit > 365, true)
