-- uses: audit_level_assessments, finding_level_assessments
SELECT entity_id, * EXCLUDE (entity_id, audit_id, finding_id)
FROM (FROM audit_level_assessments UNION ALL BY NAME FROM finding_level_assessments)
