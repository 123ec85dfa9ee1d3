-- uses: recorded_risks
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY risk_id, risk_name) AS name_uses,
        count(*) OVER (PARTITION BY risk_id, risk_category) AS category_uses
    FROM recorded_risks WHERE risk_id IS NOT NULL
)
SELECT risk_id,
    first(risk_name ORDER BY name_uses DESC, risk_name) FILTER (risk_name <> '') AS risk_name,
    first(risk_category ORDER BY category_uses DESC, risk_category) FILTER (risk_category <> '') AS risk_category,
    count(*) AS assessments, count(DISTINCT nullif(risk_name, '')) AS name_variants,
    coalesce(max(category_uses) FILTER (risk_category <> ''), 0) / count(*) AS category_share,
    min(assessment_date) AS first_assessed, max(assessment_date) AS last_assessed
FROM counted GROUP BY risk_id
