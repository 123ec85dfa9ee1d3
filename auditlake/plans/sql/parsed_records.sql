-- uses: split_records
SELECT file_pos, f[1] AS finding_id, f[2] AS audit_id, f[3] AS finding_title, f[4] AS finding_description,
    f[5] AS finding_status, f[6] AS finding_severity, f[7] AS finding_rag_status, f[8] AS opened_date,
    f[9] AS due_date, f[10] AS closed_date, f[11] AS owner, f[12] AS created_date, f[13] AS updated_date
FROM (
    SELECT file_pos, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN fields] AS f
    FROM split_records WHERE len(fields) = 13
)
