-- uses: gold_entity_risk_evolution
SELECT selection, count(reporting_date) AS entities_monitored,
    coalesce(sum(high_risk_count), 0)::BIGINT AS high_risk_count,
    coalesce(sum(open_findings_count), 0)::BIGINT AS open_findings
FROM (VALUES ('all', NULL, NULL), ('units', ['Risk', 'Operations'], NULL), ('regions', NULL, ['APAC']),
    ('both', ['Risk', 'Operations'], ['APAC']), ('absent', ['No Such Unit'], NULL)) AS s(selection, units, regions)
LEFT JOIN gold_entity_risk_evolution ON (units IS NULL OR list_contains(units, business_unit))
    AND (regions IS NULL OR list_contains(regions, region))
GROUP BY selection
