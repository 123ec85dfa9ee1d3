-- uses: risk_assessments, reporting_day
SELECT entity_id, count(*) AS assessments,
    regr_intercept(risk_score, assessment_date - as_of) AS fitted_score,
    regr_intercept(risk_score, assessment_date - as_of - 90) AS forecast_score
FROM risk_assessments, reporting_day
WHERE entity_id IS NOT NULL AND risk_score IS NOT NULL AND as_of - assessment_date BETWEEN 0 AND 450
GROUP BY entity_id HAVING count(DISTINCT assessment_date) >= 3
