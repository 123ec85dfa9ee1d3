-- uses: silver_findings
SELECT finding_id, opened_date, closed_date, days_open FROM silver_findings
