-- uses: source_cells, source_columns
SELECT source, key_value, row_count, distinct_rows,
    coalesce(string_agg(column_name, ',' ORDER BY column_position) FILTER (variants > 1), '') AS differing_columns
FROM (
    SELECT source, key_value, column_name, count(*) AS row_count, count(DISTINCT record) AS distinct_rows,
        count(DISTINCT [value]) AS variants
    FROM source_cells WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
) JOIN source_columns USING (source, column_name)
GROUP BY source, key_value, row_count, distinct_rows
