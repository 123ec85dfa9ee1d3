-- uses: silver_auditable_entities, risk_metrics
SELECT *
FROM (SELECT DISTINCT entity_id, entity_name, business_unit, region, entity_type FROM silver_auditable_entities)
LEFT JOIN risk_metrics USING (entity_id)
