-- uses: silver_auditors, silver_audits, silver_findings
WITH RECURSIVE lines AS (
    SELECT DISTINCT auditor_name, manager FROM silver_auditors
    WHERE auditor_name <> '' AND manager <> '' AND auditor_name <> manager
), chains(manager, auditor_name, distance) USING KEY (manager, auditor_name) AS (
    SELECT manager, auditor_name, 1 FROM lines
    UNION ALL
    SELECT DISTINCT c.manager, l.auditor_name, c.distance + 1
    FROM chains c JOIN lines l ON l.manager = c.auditor_name AND l.auditor_name <> c.manager
    ANTI JOIN recurring.chains known ON known.manager = c.manager AND known.auditor_name = l.auditor_name
), led AS (
    SELECT DISTINCT auditor_name, audit_id FROM silver_auditors JOIN silver_audits ON lead_auditor_id = auditor_id
)
SELECT manager, count(DISTINCT auditor_name) AS staff,
    count(DISTINCT auditor_name) FILTER (distance = 1) AS direct_reports, max(distance)::BIGINT AS levels,
    count(DISTINCT audit_id) AS audits_led, count(DISTINCT finding_id) AS overdue_findings
FROM chains LEFT JOIN led USING (auditor_name)
LEFT JOIN (FROM silver_findings WHERE is_overdue) USING (audit_id)
GROUP BY manager
