-- uses: source_cells
SELECT source, column_name, value AS raw_value, parsed_date, count(*) AS row_count
FROM source_cells WHERE ends_with(column_name, '_date') AND value IS NOT NULL GROUP BY ALL
