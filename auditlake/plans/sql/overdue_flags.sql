-- uses: silver_findings
SELECT finding_id, finding_status, due_date, is_overdue FROM silver_findings
