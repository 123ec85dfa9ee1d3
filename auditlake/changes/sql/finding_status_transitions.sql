-- uses: cleaned_updates
WITH entries AS (
    SELECT * FROM cleaned_updates
    QUALIFY finding_status IS DISTINCT FROM lag(finding_status) OVER (PARTITION BY finding_id ORDER BY changed_at, update_id)
), stays AS (
    SELECT finding_id, finding_status AS from_status, lead(finding_status) OVER edits AS to_status,
        (epoch_us(lead(changed_at) OVER edits) - epoch_us(changed_at)) / 3.6e9 AS hours
    FROM entries WINDOW edits AS (PARTITION BY finding_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT finding_id) AS findings,
    avg(hours) AS mean_stay_hours
FROM stays WHERE to_status IS NOT NULL GROUP BY ALL
