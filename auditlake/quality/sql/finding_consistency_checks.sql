-- uses: silver_findings, silver_audits, reporting_day
SELECT finding_id, rule_name, count(*) AS row_count
FROM (
    SELECT finding_id, unnest([
        if(finding_status = 'Closed' AND closed_date IS NULL, 'closed_without_date', NULL),
        if(finding_status IN ('Open', 'In Progress') AND closed_date IS NOT NULL, 'dated_but_open', NULL),
        if(due_date < opened_date, 'due_before_opened', NULL),
        if(opened_date > as_of, 'opened_in_future', NULL),
        if(closed_date > as_of, 'closed_in_future', NULL),
        if(opened_date < (SELECT min(actual_start_date) FROM silver_audits a WHERE a.audit_id = f.audit_id),
            'opened_before_audit', NULL)]) AS rule_name
    FROM silver_findings f, reporting_day
)
WHERE rule_name IS NOT NULL GROUP BY ALL
