SELECT auditor_id,
    regexp_replace(COLUMNS('name|email|team|manager|status'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS "\0",
    'batch-0001' AS _batch_id, '2024-12-31T00:00:00' AS _load_timestamp
FROM auditors
