WITH read AS (
    SELECT *, try_cast(replace(regexp_extract(COLUMNS('^(opened|closed)_date$'),
        '^\p{Zs}*(?:0000|(\d{4}[-/]\d\d?[-/]\d\d?)(?:[ T]\d\d:\d\d|\p{Zs}*$))', 1), '/', '-') AS DATE) AS "\1"
    FROM findings
)
SELECT * EXCLUDE (opened, closed), concat_ws(',',
    if(finding_id IS NULL, 'missing_finding_id', NULL),
    if(audit_id IS NULL, 'missing_audit_id', NULL),
    if(opened_date IS NULL, 'missing_opened_date', if(opened IS NULL, 'unreadable_opened_date', NULL)),
    if(closed < opened, 'closed_before_opened', NULL)) AS reasons
FROM read WHERE reasons <> ''
