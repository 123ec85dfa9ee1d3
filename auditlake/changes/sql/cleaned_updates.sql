WITH cleaned AS (
    SELECT DISTINCT ON (update_id) update_id, changed_at, finding_id, audit_id,
        upper(regexp_replace(COLUMNS('status|severity'), '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS "\0_raw",
        try_cast(replace(regexp_extract(COLUMNS('_date$'),
            '^\p{Zs}*(?:0000|(\d{4}[-/]\d\d?[-/]\d\d?)(?:[ T]\d\d:\d\d|\p{Zs}*$))', 1), '/', '-') AS DATE) AS "\0"
    FROM finding_updates WHERE finding_id IS NOT NULL
)
SELECT *,
    coalesce(MAP {'GREEN': 'Green', 'G': 'Green', 'AMBER': 'Amber', 'A': 'Amber', 'AMBER FLAG': 'Amber',
        'RED': 'Red', 'R': 'Red'}[finding_rag_status_raw], 'Unknown') AS finding_rag_status,
    coalesce(MAP {'OPEN': 'Open', 'IN PROGRESS': 'In Progress',
        'CLOSED': 'Closed'}[finding_status_raw], 'Unknown') AS finding_status,
    coalesce(MAP {'LOW': 'Low', 'MEDIUM': 'Medium', 'HIGH': 'High',
        'CRITICAL': 'Critical'}[finding_severity_raw], 'Unknown') AS finding_severity
FROM cleaned
