-- uses: split_records
SELECT file_pos, record_text,
    CASE WHEN record_text = '' THEN 'empty' WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) < 13 THEN 'too_few_fields' ELSE 'too_many_fields' END AS fault,
    len(fields) AS field_count
FROM split_records WHERE len(fields) IS DISTINCT FROM 13
