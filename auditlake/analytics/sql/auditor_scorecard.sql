-- uses: silver_auditors, silver_audits, silver_findings
SELECT auditor_id, count(DISTINCT audit_id) AS audits_led, count(DISTINCT entity_id) AS entities_audited,
    count(DISTINCT audit_id) FILTER (audit_rating = 'Unsatisfactory') AS unsatisfactory_audits,
    count(DISTINCT finding_id) AS findings_raised,
    count(DISTINCT finding_id) FILTER (finding_rag_status = 'Amber') AS amber_findings,
    count(DISTINCT finding_id) FILTER (is_overdue) AS overdue_findings
FROM silver_auditors
LEFT JOIN (FROM silver_audits WHERE audit_id IS NOT NULL) ON lead_auditor_id = auditor_id
LEFT JOIN silver_findings USING (audit_id)
WHERE auditor_id IS NOT NULL GROUP BY auditor_id
