-- uses: entity_findings
SELECT entity_id, count(DISTINCT finding_id) AS findings_count,
    count(DISTINCT finding_id) FILTER (finding_rag_status = 'Amber') AS amber_findings_count,
    count(DISTINCT finding_id) FILTER (finding_status = 'Open') AS open_findings_count
FROM entity_findings GROUP BY entity_id
