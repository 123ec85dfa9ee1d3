-- uses: repeat_findings, findings_latest_version
WITH RECURSIVE ancestors AS (
    SELECT entity_id, risk_id, finding_id, opened_date, previous_finding_id AS ancestor, 1::BIGINT AS depth
    FROM repeat_findings
    UNION ALL
    SELECT a.entity_id, a.risk_id, a.finding_id, a.opened_date, r.previous_finding_id, depth + 1
    FROM ancestors a JOIN repeat_findings r
        ON r.entity_id = a.entity_id AND r.risk_id = a.risk_id AND r.finding_id = ancestor
)
SELECT entity_id, risk_id, a.finding_id, ancestor AS root_finding_id, depth AS repeat_depth,
    root.opened_date AS root_opened_date, a.opened_date - root.opened_date AS days_since_root
FROM ancestors a JOIN findings_latest_version root ON root.finding_id = ancestor
QUALIFY depth = max(depth) OVER (PARTITION BY entity_id, risk_id, a.finding_id)
