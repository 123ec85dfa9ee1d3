-- uses: gold_entity_risk_evolution, risk_assessments, reporting_day
WITH worst AS (
    SELECT DISTINCT ON (entity_id) entity_id, risk_id AS worst_risk_id, risk_score AS worst_risk_score
    FROM risk_assessments, reporting_day
    WHERE risk_id IS NOT NULL AND risk_score IS NOT NULL AND as_of - assessment_date <= 90
    ORDER BY risk_score DESC, risk_id
)
SELECT business_unit, entity_id,
    rank() OVER (PARTITION BY business_unit ORDER BY risk_score_change_3m DESC) AS watch_rank,
    risk_score_change_3m, worst_risk_id, worst_risk_score
FROM (
    SELECT DISTINCT business_unit, entity_id, risk_score_change_3m FROM gold_entity_risk_evolution
    WHERE risk_trend_direction = 'Deteriorating'
) LEFT JOIN worst USING (entity_id)
QUALIFY watch_rank <= 10
