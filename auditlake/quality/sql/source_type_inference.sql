-- uses: source_cells, source_columns
SELECT source, column_name, column_position, count(*) FILTER (trimmed <> '') AS filled,
    count(*) FILTER (regexp_full_match(trimmed, '[+-]?\d{1,18}')) AS integer_values,
    count(*) FILTER (regexp_full_match(trimmed, '[+-]?\d+(\.\d+)?')) AS number_values,
    count(parsed_date) AS date_values,
    CASE filled WHEN 0 THEN 'string' WHEN integer_values THEN 'bigint' WHEN number_values THEN 'double'
        WHEN date_values THEN 'date' ELSE 'string' END AS inferred_type
FROM source_columns LEFT JOIN source_cells USING (source, column_name)
GROUP BY source, column_name, column_position
