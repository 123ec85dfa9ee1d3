-- uses: selected_entities
SELECT count(*) AS entities_monitored, coalesce(sum(high_risk_count), 0)::BIGINT AS high_risk_count,
    coalesce(sum(open_findings_count), 0)::BIGINT AS open_findings
FROM selected_entities
