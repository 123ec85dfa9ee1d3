-- uses: overdue_by_unit
SELECT business_unit, owner_key,
    row_number() OVER (PARTITION BY business_unit ORDER BY overdue_findings DESC, oldest_due_date, owner_key) AS owner_rank,
    overdue_findings, oldest_due_date
FROM (
    SELECT business_unit, upper(owner) AS owner_key, count(DISTINCT finding_id) AS overdue_findings,
        min(due_date) AS oldest_due_date
    FROM overdue_by_unit WHERE owner <> '' GROUP BY ALL
)
QUALIFY owner_rank <= 10
