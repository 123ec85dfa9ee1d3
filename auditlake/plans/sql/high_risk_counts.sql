-- uses: risk_metrics
SELECT entity_id, high_risk_count FROM risk_metrics
