-- uses: gold_entity_risk_evolution
SELECT 'business_unit' AS dimension, business_unit AS option_value FROM gold_entity_risk_evolution
UNION SELECT 'region', region FROM gold_entity_risk_evolution
