-- uses: audit_level_assessments, finding_level_assessments
WITH found AS (
    SELECT finding_id, entity_id, risk_id, assessment_date, max(risk_score) AS finding_score
    FROM finding_level_assessments GROUP BY ALL
), audited AS (
    SELECT entity_id, risk_id, assessment_date AS audit_date, max(risk_score) AS audit_score
    FROM audit_level_assessments GROUP BY ALL
)
SELECT f.*, audit_date, audit_score, (finding_score >= 8 AND audit_score < 8) IS TRUE AS newly_high
FROM (FROM found WHERE COLUMNS(*) IS NOT NULL) f
ASOF LEFT JOIN (FROM audited WHERE COLUMNS(*) IS NOT NULL) a
    ON f.entity_id = a.entity_id AND f.risk_id = a.risk_id AND assessment_date >= audit_date
