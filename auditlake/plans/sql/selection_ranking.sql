-- uses: selected_entities
SELECT entity_id, entity_name, risk_score_change_3m, risk_trend_direction,
    rank() OVER (ORDER BY risk_score_change_3m NULLS LAST) AS change_rank
FROM selected_entities ORDER BY change_rank
