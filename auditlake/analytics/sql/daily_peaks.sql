-- uses: risk_assessments
SELECT * FROM (
    SELECT entity_id, risk_id, assessment_date AS day, max(risk_score) AS score FROM risk_assessments GROUP BY ALL
) WHERE COLUMNS(*) IS NOT NULL
