-- uses: finding_links
SELECT finding_id, count(finding_risk_id) AS linked_risk_count FROM finding_links GROUP BY finding_id
