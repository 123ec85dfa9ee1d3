-- uses: silver_findings
SELECT backlog_date, finding_rag_status,
    count(*) FILTER (opened_date = backlog_date) AS opened,
    count(*) FILTER (closed_date = backlog_date) AS closed,
    count(*) FILTER (is_unclosed) AS backlog,
    count(*) FILTER (is_unclosed AND due_date < backlog_date) AS past_due
FROM (
    SELECT *, opened_date <= backlog_date AND coalesce(closed_date > backlog_date, true) AS is_unclosed
    FROM (
        SELECT day::DATE AS backlog_date, unnest(['Green', 'Amber', 'Red', 'Unknown']) AS finding_rag_status
        FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(day)
    ) LEFT JOIN silver_findings USING (finding_rag_status)
)
GROUP BY ALL
