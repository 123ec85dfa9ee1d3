-- uses: findings_before_and_after as findings, findings_latest_version
SELECT coalesce(b.finding_id, a.finding_id)[2:] AS finding_id,
    CASE WHEN b.finding_id IS NULL THEN 'added' WHEN a.finding_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN concat_ws(',',
        if(b.audit_id <> a.audit_id, 'audit_id', NULL),
        if(b.finding_status <> a.finding_status, 'finding_status', NULL),
        if(b.finding_severity <> a.finding_severity, 'finding_severity', NULL),
        if(b.finding_rag_status <> a.finding_rag_status, 'finding_rag_status', NULL),
        if(b.opened_date <> a.opened_date, 'opened_date', NULL),
        if(b.due_date IS DISTINCT FROM a.due_date, 'due_date', NULL),
        if(b.closed_date IS DISTINCT FROM a.closed_date, 'closed_date', NULL),
        if(b.owner IS DISTINCT FROM a.owner, 'owner', NULL)) END AS changed_columns,
    b.finding_status AS status_before, a.finding_status AS status_after,
    b.finding_rag_status AS rag_before, a.finding_rag_status AS rag_after
FROM (FROM findings_latest_version WHERE finding_id[1] = '<') b
FULL JOIN (FROM findings_latest_version WHERE finding_id[1] = '>') a ON a.finding_id[2:] = b.finding_id[2:]
WHERE changed_columns IS DISTINCT FROM ''
