-- uses: risk_assessments
SELECT DISTINCT ON (entity_id, assessment_date) entity_id, assessment_date,
    count(*) OVER (PARTITION BY entity_id, assessment_date) AS day_assessments,
    count(*) OVER period AS period_assessments, avg(risk_score) OVER period AS period_mean,
    max(risk_score) OVER period AS period_max
FROM risk_assessments WHERE COLUMNS(['entity_id', 'risk_score', 'assessment_date']) IS NOT NULL
WINDOW period AS (PARTITION BY entity_id ORDER BY assessment_date RANGE INTERVAL 90 DAYS PRECEDING)
