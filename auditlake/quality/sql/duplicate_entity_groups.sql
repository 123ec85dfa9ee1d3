WITH RECURSIVE names AS (
    SELECT DISTINCT entity_id, nullif(regexp_replace(lower(entity_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name
    FROM auditable_entities WHERE entity_id IS NOT NULL
), reached AS (
    SELECT entity_id, entity_id AS other FROM names
    UNION
    SELECT reached.entity_id, b.entity_id
    FROM reached JOIN names a ON a.entity_id = other JOIN names b USING (name)
)
SELECT entity_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY entity_id
