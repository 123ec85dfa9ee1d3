-- uses: risk_metrics
SELECT entity_id, COLUMNS('_avg_') FROM risk_metrics
