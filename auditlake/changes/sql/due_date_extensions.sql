-- uses: cleaned_updates
SELECT finding_id, count(*) FILTER (due_date > replaced) AS extensions,
    sum(greatest(due_date - replaced, 0))::BIGINT AS days_added,
    count(*) FILTER (due_date > replaced AND changed_at::DATE > replaced) AS after_due,
    first(due_date ORDER BY changed_at, update_id) AS first_due_date,
    last(due_date ORDER BY changed_at, update_id) AS last_due_date
FROM (
    SELECT *, lag(due_date) OVER (PARTITION BY finding_id ORDER BY changed_at, update_id) AS replaced
    FROM cleaned_updates WHERE due_date IS NOT NULL
)
GROUP BY finding_id HAVING extensions > 0
