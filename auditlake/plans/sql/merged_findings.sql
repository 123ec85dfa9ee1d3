-- uses: silver_findings
SELECT finding_id, finding_title, finding_status, finding_rag_status, finding_severity,
    opened_date, due_date, closed_date, days_open, is_overdue, audit_id, count(*) AS copies
FROM silver_findings GROUP BY ALL
