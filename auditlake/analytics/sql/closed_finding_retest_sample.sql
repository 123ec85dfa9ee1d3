-- uses: findings_latest_version
SELECT finding_id, audit_id, finding_severity,
    row_number() OVER (stratum ORDER BY sha256('retest-2024:' || finding_id)) AS draw_no,
    ceil(count(*) OVER stratum / CASE finding_severity WHEN 'Critical' THEN 1 WHEN 'High' THEN 4 ELSE 20 END)::BIGINT
        AS sample_size,
    count(*) OVER stratum AS stratum_size
FROM findings_latest_version WHERE finding_status = 'Closed' AND year(closed_date) = 2024
WINDOW stratum AS (PARTITION BY finding_severity)
QUALIFY draw_no <= sample_size
