-- uses: gold_entity_risk_evolution
WITH changes AS (
    SELECT DISTINCT business_unit, entity_id, risk_score_change_3m, risk_score_change_3m::DECIMAL(18, 4) AS change
    FROM gold_entity_risk_evolution WHERE risk_score_change_3m IS NOT NULL
), centred AS (
    SELECT *, median(change) OVER (PARTITION BY business_unit) AS middle FROM changes
)
SELECT business_unit, entity_id, risk_score_change_3m, count(*) OVER unit AS peers, middle::DOUBLE AS peer_median,
    (median(abs(change - middle)) OVER unit)::DOUBLE AS peer_mad,
    abs(change - middle) > 3 * median(abs(change - middle)) OVER unit AS is_outlier
FROM centred WINDOW unit AS (PARTITION BY business_unit)
