SELECT file_pos, record_text,
    CASE WHEN record_text <> '' AND regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
        THEN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) END AS fields
FROM finding_csv_records
