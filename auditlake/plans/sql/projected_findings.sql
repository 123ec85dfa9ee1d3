WITH cleaned AS (
    SELECT finding_id, audit_id,
        regexp_replace(COLUMNS('title|description|owner'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS "\0",
        upper(regexp_replace(COLUMNS('status|severity'), '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS "\0_raw",
        try_cast(replace(regexp_extract(COLUMNS('_date$'),
            '^\p{Zs}*(?:0000|(\d{4}[-/]\d\d?[-/]\d\d?)(?:[ T]\d\d:\d\d|\p{Zs}*$))', 1), '/', '-') AS DATE) AS "\0"
    FROM findings
)
SELECT finding_id, audit_id, finding_title, finding_description, COLUMNS('_raw$'),
    opened_date, due_date, closed_date, owner, created_date, updated_date,
    'batch-0001' AS _batch_id, '2024-12-31T00:00:00' AS _load_timestamp
FROM cleaned
