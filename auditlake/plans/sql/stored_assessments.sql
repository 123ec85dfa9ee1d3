-- uses: audit_level_assessments
SELECT * FROM audit_level_assessments
