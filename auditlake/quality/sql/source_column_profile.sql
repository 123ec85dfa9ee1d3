-- uses: source_cells, source_columns
SELECT source, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trimmed = ''), 0)::BIGINT AS blank_count,
    coalesce(sum(n) FILTER (trimmed <> '' AND trimmed <> value), 0)::BIGINT AS padded_count,
    count(value) AS distinct_count, max(length(value)) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM source_columns
LEFT JOIN (SELECT source, column_name, value, trimmed, count(*) AS n FROM source_cells GROUP BY ALL)
    USING (source, column_name)
GROUP BY source, column_name
