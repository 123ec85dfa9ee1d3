-- uses: risk_assessments, silver_auditable_entities, reporting_day
WITH cells AS (
    SELECT business_unit, risk_category, count(*) AS assessments, count(DISTINCT entity_id) AS entities,
        count(DISTINCT entity_id) FILTER (risk_score >= 8) AS high_risk_entities,
        avg(risk_score) FILTER (age <= 90) AS risk_score_avg_current,
        avg(risk_score) FILTER (age BETWEEN 90 AND 180) AS risk_score_avg_3m_ago,
        count(units) FILTER (age <= 90) AS n_now, count(units) FILTER (age BETWEEN 90 AND 180) AS n_past,
        sum(units) FILTER (age <= 90) * n_past - sum(units) FILTER (age BETWEEN 90 AND 180) * n_now AS gap
    FROM (SELECT *, as_of - assessment_date AS age, round(risk_score * 1e6)::HUGEINT AS units
        FROM risk_assessments, reporting_day)
    JOIN (SELECT DISTINCT entity_id, business_unit FROM silver_auditable_entities) USING (entity_id)
    GROUP BY business_unit, risk_category
)
SELECT * EXCLUDE (n_now, n_past, gap),
    sign(gap) * ((abs(gap) // (n_now * n_past) + 5000) // 10000) / 100 AS risk_score_change_3m,
    if(abs(risk_score_change_3m) > 0.5, if(gap < 0, 'Improving', 'Deteriorating'), 'Stable') AS risk_trend_direction
FROM cells
