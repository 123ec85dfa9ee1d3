-- uses: gold_entity_risk_evolution
SELECT grouping(business_unit) = 1 AS all_units, grouping(region) = 1 AS all_regions, business_unit, region,
    count(*) AS entities_monitored,
    count(*) FILTER (risk_trend_direction = 'Improving') AS improving,
    count(*) FILTER (risk_trend_direction = 'Deteriorating') AS deteriorating,
    coalesce(sum(high_risk_count), 0)::BIGINT AS high_risk_count,
    coalesce(sum(open_findings_count), 0)::BIGINT AS open_findings,
    coalesce(sum(amber_findings_count), 0)::BIGINT AS amber_findings
FROM gold_entity_risk_evolution GROUP BY CUBE (business_unit, region)
