WITH cells AS (
    FROM (SELECT 'auditable_entities' AS source, entity_id AS key_value, t::VARCHAR AS record, * FROM auditable_entities t)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source, key_value, record)))
    UNION ALL FROM (SELECT 'auditors' AS source, auditor_id AS key_value, t::VARCHAR AS record, * FROM auditors t)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source, key_value, record)))
    UNION ALL FROM (SELECT 'audits' AS source, audit_id AS key_value, t::VARCHAR AS record, * FROM audits t)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source, key_value, record)))
    UNION ALL FROM (SELECT 'findings' AS source, finding_id AS key_value, t::VARCHAR AS record, * FROM findings t)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source, key_value, record)))
    UNION ALL FROM (SELECT 'audit_risks' AS source, audit_risk_id AS key_value, t::VARCHAR AS record, * FROM audit_risks t)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source, key_value, record)))
    UNION ALL FROM (SELECT 'finding_risks' AS source, finding_risk_id AS key_value, t::VARCHAR AS record, * FROM finding_risks t)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source, key_value, record)))
)
SELECT *, regexp_replace(value, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS trimmed,
    try_cast(replace(regexp_extract(trimmed,
        '^(?:0000|(\d{4}[-/]\d\d?[-/]\d\d?)(?:[ T]\d\d:\d\d|$))', 1), '/', '-') AS DATE) AS parsed_date
FROM cells
