SELECT *, 'findings' AS _source_file, '2024-12-31T00:00:00' AS _load_timestamp, 'batch-0001' AS _batch_id
FROM findings
