-- uses: silver_audits, silver_auditors
SELECT audit_id, lead_auditor_id, auditor_name AS lead_auditor_name, coalesce(n, 1) AS copies
FROM silver_audits
LEFT JOIN (SELECT auditor_id, auditor_name, count(*) AS n FROM silver_auditors GROUP BY ALL)
    ON auditor_id = lead_auditor_id
