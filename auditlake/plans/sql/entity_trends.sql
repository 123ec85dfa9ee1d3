-- uses: gold_entity_risk_evolution
SELECT entity_id, risk_score_change_3m, risk_trend_direction FROM gold_entity_risk_evolution
