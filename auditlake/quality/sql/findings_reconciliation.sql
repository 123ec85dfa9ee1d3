-- uses: normalised_findings
WITH judged AS (
    SELECT finding_id, 1 AS one, CASE
        WHEN finding_id IS NULL OR audit_id IS NULL OR opened_date IS NULL OR closed_date < opened_date
            THEN 'rejected'
        WHEN (audit_id IN (SELECT audit_id FROM audits)) IS NOT TRUE THEN 'no_audit'
        WHEN (audit_id IN (SELECT audit_id FROM audits JOIN auditable_entities USING (entity_id))) IS NOT TRUE
            THEN 'no_entity'
        WHEN finding_rag_status <> 'Amber' THEN 'not_amber'
        ELSE 'reported' END AS outcome
    FROM normalised_findings
)
SELECT outcome, count(one) AS row_count, count(DISTINCT finding_id) AS findings
FROM unnest(['rejected', 'no_audit', 'no_entity', 'not_amber', 'reported']) AS outcomes(outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome
