-- uses: projected_findings
SELECT *,
    coalesce(MAP {'GREEN': 'Green', 'G': 'Green', 'AMBER': 'Amber', 'A': 'Amber', 'AMBER FLAG': 'Amber',
        'RED': 'Red', 'R': 'Red'}[finding_rag_status_raw], 'Unknown') AS finding_rag_status,
    coalesce(MAP {'OPEN': 'Open', 'IN PROGRESS': 'In Progress',
        'CLOSED': 'Closed'}[finding_status_raw], 'Unknown') AS finding_status,
    coalesce(MAP {'LOW': 'Low', 'MEDIUM': 'Medium', 'HIGH': 'High',
        'CRITICAL': 'Critical'}[finding_severity_raw], 'Unknown') AS finding_severity
FROM projected_findings
