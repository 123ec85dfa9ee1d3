SELECT COLUMNS('_id$'),
    regexp_replace(COLUMNS('name|category|rating'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS "\0",
    try_cast(regexp_extract(risk_score, '^\p{Zs}*([+-]?\d+(?:\.\d+)?)\p{Zs}*$', 1) AS DOUBLE) AS risk_score,
    try_cast(replace(regexp_extract(COLUMNS('_date$'),
        '^\p{Zs}*(?:0000|(\d{4}[-/]\d\d?[-/]\d\d?)(?:[ T]\d\d:\d\d|\p{Zs}*$))', 1), '/', '-') AS DATE) AS "\0",
    'batch-0001' AS _batch_id, '2024-12-31T00:00:00' AS _load_timestamp
FROM audit_risks
