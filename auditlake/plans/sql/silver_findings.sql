-- uses: normalised_findings, reporting_day
SELECT normalised_findings.*,
    coalesce(closed_date, as_of) - opened_date AS days_open,
    (finding_status <> 'Closed' AND due_date < as_of) IS TRUE AS is_overdue
FROM normalised_findings, reporting_day
WHERE COLUMNS(['finding_id', 'audit_id', 'opened_date']) IS NOT NULL
    AND (closed_date < opened_date) IS NOT TRUE
