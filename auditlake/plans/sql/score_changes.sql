-- uses: risk_metrics
SELECT entity_id, COLUMNS('_change_') FROM risk_metrics
