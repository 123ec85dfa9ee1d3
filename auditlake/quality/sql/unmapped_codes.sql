-- uses: silver_findings
SELECT code_column, code_value, count(*) AS row_count, count(DISTINCT finding_id) AS findings,
    count(*) / (SELECT count(*) FROM silver_findings) AS row_share
FROM (
    SELECT finding_id, unnest(['finding_status', 'finding_severity', 'finding_rag_status']) AS code_column,
        unnest([finding_status_raw, finding_severity_raw, finding_rag_status_raw]) AS code_value,
        unnest([finding_status, finding_severity, finding_rag_status]) AS label
    FROM silver_findings
)
WHERE label = 'Unknown' GROUP BY code_column, code_value
