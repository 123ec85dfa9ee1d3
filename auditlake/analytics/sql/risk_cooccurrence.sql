-- uses: risk_assessments
WITH held AS (
    SELECT entity_id, risk_id, count(*) OVER (PARTITION BY risk_id) AS entities
    FROM risk_assessments WHERE entity_id IS NOT NULL AND risk_id IS NOT NULL GROUP BY entity_id, risk_id
)
SELECT a.risk_id AS risk_a, b.risk_id AS risk_b, count(*) AS entities_both,
    a.entities AS entities_a, b.entities AS entities_b,
    count(*) * (SELECT count(DISTINCT entity_id) FROM held) / (a.entities * b.entities) AS lift
FROM held a JOIN held b ON a.entity_id = b.entity_id AND a.risk_id < b.risk_id
GROUP BY a.risk_id, b.risk_id, a.entities, b.entities HAVING count(*) >= 5
