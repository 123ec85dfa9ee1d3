-- uses: silver_audits
WITH rated AS (
    SELECT DISTINCT entity_id, actual_end_date, audit_id, audit_rating FROM silver_audits
    WHERE audit_status = 'Completed' AND audit_rating IN ('Satisfactory', 'Needs Improvement', 'Unsatisfactory')
), steps AS (
    SELECT audit_rating AS from_rating, lead(audit_rating) OVER sequence AS to_rating,
        lead(actual_end_date) OVER sequence - actual_end_date AS gap
    FROM rated WHERE COLUMNS(*) IS NOT NULL
    WINDOW sequence AS (PARTITION BY entity_id ORDER BY actual_end_date, audit_id, audit_rating)
)
SELECT from_rating, to_rating, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_rating) AS move_share, avg(gap) AS mean_gap_days
FROM steps WHERE to_rating IS NOT NULL GROUP BY from_rating, to_rating
