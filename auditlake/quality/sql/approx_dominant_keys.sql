-- uses: source_cells
SELECT source || '.' || column_name AS key_column, value AS key_value,
    (sum(count(*)) OVER (PARTITION BY source, column_name))::BIGINT AS filled_rows, count(*) AS rows_estimate
FROM source_cells
WHERE key_column IN ('findings.audit_id', 'findings.owner', 'audits.entity_id', 'finding_risks.risk_id')
    AND value IS NOT NULL
GROUP BY source, column_name, value
QUALIFY rows_estimate * 100 >= filled_rows
