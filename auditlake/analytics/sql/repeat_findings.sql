-- uses: findings_latest_version, silver_audits, silver_finding_risks
WITH cases AS (
    SELECT DISTINCT entity_id, risk_id, finding_id, opened_date, closed_date
    FROM findings_latest_version JOIN silver_audits USING (audit_id) JOIN silver_finding_risks USING (finding_id)
)
SELECT entity_id, risk_id, this.finding_id, this.opened_date, earlier.finding_id AS previous_finding_id,
    earlier.closed_date AS previous_closed_date, this.opened_date - earlier.closed_date AS gap_days
FROM cases this JOIN cases earlier USING (entity_id, risk_id)
WHERE gap_days BETWEEN 1 AND 365
QUALIFY row_number() OVER (PARTITION BY entity_id, risk_id, this.finding_id ORDER BY gap_days, earlier.finding_id) = 1
