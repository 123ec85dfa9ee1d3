-- uses: parsed_records
SELECT * EXCLUDE (file_pos), 'findings' AS _source_file, '2024-12-31T00:00:00' AS _load_timestamp,
    'batch-0001' AS _batch_id, row_number() OVER (ORDER BY file_pos) AS _source_row_num
FROM parsed_records
