WITH cleaned AS (
    SELECT COLUMNS('_id$'),
        regexp_replace(COLUMNS('name|type|status|rating'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS "\0",
        try_cast(replace(regexp_extract(COLUMNS('_date$'),
            '^\p{Zs}*(?:0000|(\d{4}[-/]\d\d?[-/]\d\d?)(?:[ T]\d\d:\d\d|\p{Zs}*$))', 1), '/', '-') AS DATE) AS "\0"
    FROM audits
)
SELECT audit_id, entity_id, audit_name, audit_type, audit_status, planned_start_date, actual_start_date,
    actual_end_date, audit_rating, lead_auditor_id, created_date, updated_date,
    'batch-0001' AS _batch_id, '2024-12-31T00:00:00' AS _load_timestamp
FROM cleaned
