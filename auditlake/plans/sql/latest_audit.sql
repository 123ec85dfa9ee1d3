-- uses: silver_auditable_entities, silver_audits
SELECT entity_id, audit_id AS latest_audit_id, audit_rating AS latest_audit_rating,
    actual_end_date AS latest_audit_end_date
FROM silver_auditable_entities LEFT JOIN silver_audits USING (entity_id)
WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_id
    ORDER BY actual_end_date DESC NULLS LAST, audit_id DESC NULLS LAST, audit_rating DESC NULLS LAST) = 1
