-- uses: risk_metrics
SELECT entity_id, total_risks FROM risk_metrics
