-- uses: gold_entity_risk_evolution
SELECT * FROM gold_entity_risk_evolution WHERE region = 'EMEA'
