-- uses: gold_entity_risk_evolution
SELECT * FROM gold_entity_risk_evolution
WHERE business_unit IN ('Risk', 'Operations') AND (region IN ('EMEA', 'APAC') OR region IS NULL)
