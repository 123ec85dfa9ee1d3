-- uses: gold_entity_risk_evolution
SELECT entity_id, entity_name, business_unit, region, entity_type, latest_audit_end_date, reporting_date
FROM gold_entity_risk_evolution
