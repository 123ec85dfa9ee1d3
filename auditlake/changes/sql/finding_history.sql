-- uses: cleaned_updates
WITH starts AS (
    SELECT *, (finding_status, finding_severity, finding_rag_status, due_date) AS tracked FROM cleaned_updates
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY finding_id ORDER BY changed_at, update_id)
)
SELECT finding_id, row_number() OVER edits AS version_no, update_id,
    finding_status, finding_severity, finding_rag_status, due_date,
    changed_at AS valid_from, lead(changed_at) OVER edits AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW edits AS (PARTITION BY finding_id ORDER BY changed_at, update_id)
