-- uses: risk_assessments, silver_auditable_entities
WITH grid AS (
    SELECT DISTINCT entity_id, last_day(make_date(2024, month, 1)) AS reporting_date
    FROM silver_auditable_entities, generate_series(1, 12) AS months(month) WHERE entity_id IS NOT NULL
), sums AS (
    SELECT entity_id, reporting_date,
        avg(risk_score) FILTER (age BETWEEN 0 AND 90) AS risk_score_avg_current,
        avg(risk_score) FILTER (age BETWEEN 90 AND 180) AS risk_score_avg_3m_ago,
        count(units) FILTER (age BETWEEN 0 AND 90) AS n_now, count(units) FILTER (age BETWEEN 90 AND 180) AS n_past,
        sum(units) FILTER (age BETWEEN 0 AND 90) * n_past - sum(units) FILTER (age BETWEEN 90 AND 180) * n_now AS gap
    FROM (SELECT *, reporting_date - assessment_date AS age, round(risk_score * 1e6)::HUGEINT AS units
        FROM grid LEFT JOIN risk_assessments USING (entity_id))
    GROUP BY entity_id, reporting_date
), trends AS (
    SELECT * EXCLUDE (n_now, n_past, gap),
        sign(gap) * ((abs(gap) // (n_now * n_past) + 5000) // 10000) / 100 AS risk_score_change_3m,
        if(abs(risk_score_change_3m) > 0.5, if(gap < 0, 'Improving', 'Deteriorating'), 'Stable') AS risk_trend_direction
    FROM sums
)
SELECT *, lag(risk_trend_direction) OVER (PARTITION BY entity_id ORDER BY reporting_date) AS previous_direction
FROM trends
