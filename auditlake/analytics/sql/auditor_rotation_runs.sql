-- uses: silver_audits
WITH led AS (
    SELECT DISTINCT entity_id, actual_end_date, audit_id, lead_auditor_id FROM silver_audits
    WHERE audit_status = 'Completed'
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY actual_end_date, audit_id, lead_auditor_id) AS place,
        row_number() OVER (PARTITION BY entity_id, lead_auditor_id ORDER BY actual_end_date, audit_id) AS own_place
    FROM led WHERE COLUMNS(*) IS NOT NULL
)
SELECT entity_id, row_number() OVER (PARTITION BY entity_id ORDER BY min(place)) AS run_no, lead_auditor_id,
    count(*) AS audits, min(actual_end_date) AS first_end_date, max(actual_end_date) AS last_end_date
FROM islands GROUP BY entity_id, lead_auditor_id, place - own_place HAVING count(*) >= 3
