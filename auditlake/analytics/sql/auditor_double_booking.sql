-- uses: silver_audits
WITH engagements AS (
    SELECT * FROM (
        SELECT DISTINCT lead_auditor_id, audit_id, actual_start_date AS first_day, actual_end_date AS last_day
        FROM silver_audits WHERE coalesce(audit_status, '') <> 'Cancelled'
    ) WHERE COLUMNS(*) IS NOT NULL AND first_day <= last_day
), turning_points AS (
    SELECT lead_auditor_id, first_day AS day FROM engagements
    UNION SELECT lead_auditor_id, last_day + 1 FROM engagements
), stretches AS (
    SELECT lead_auditor_id, day, count(*) AS engagements,
        count(*) FILTER (day BETWEEN first_day AND last_day) AS running,
        lead(day) OVER (PARTITION BY lead_auditor_id ORDER BY day) - day AS days
    FROM turning_points JOIN engagements USING (lead_auditor_id) GROUP BY lead_auditor_id, day
)
SELECT lead_auditor_id, engagements, sum(if(running >= 1, days, 0))::BIGINT AS busy_days,
    sum(if(running >= 2, days, 0))::BIGINT AS overbooked_days, max(running) AS peak_load,
    first(day ORDER BY running DESC, day) AS peak_date
FROM stretches GROUP BY ALL
