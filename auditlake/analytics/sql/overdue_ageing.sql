-- uses: overdue_by_unit
SELECT business_unit, finding_severity,
    CASE WHEN days > 365 THEN '366+' WHEN days > 180 THEN '181-365' WHEN days > 90 THEN '91-180'
        WHEN days > 30 THEN '31-90' ELSE '1-30' END AS age_band,
    count(DISTINCT finding_id) AS findings,
    count(DISTINCT finding_id) FILTER (finding_rag_status = 'Amber') AS amber_findings,
    count(DISTINCT finding_id) FILTER (finding_rag_status = 'Red') AS red_findings,
    max(days) AS max_days_overdue
FROM overdue_by_unit GROUP BY ALL
