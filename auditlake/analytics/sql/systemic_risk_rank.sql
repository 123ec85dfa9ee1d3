-- uses: risk_assessments
WITH RECURSIVE edges AS (
    SELECT entity_id, risk_id, count(*) AS weight FROM risk_assessments
    WHERE entity_id IS NOT NULL AND risk_id IS NOT NULL AND risk_score >= 8 GROUP BY ALL
), arcs AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY node_type, node_id) AS share,
        count(DISTINCT (node_type, node_id)) OVER () AS nodes
    FROM (
        SELECT 'entity' AS node_type, entity_id AS node_id, 'risk' AS to_type, risk_id AS to_id, weight FROM edges
        UNION ALL SELECT 'risk', risk_id, 'entity', entity_id, weight FROM edges
    )
), ranks AS (
    SELECT 0 AS step, node_type, node_id, count(*) AS neighbours, 1 / max(nodes) AS centrality FROM arcs GROUP BY ALL
    UNION ALL
    SELECT step + 1, to_type, to_id, count(*), 0.15 / max(nodes) + 0.85 * sum(centrality * share)
    FROM ranks JOIN arcs USING (node_type, node_id) WHERE step < 20 GROUP BY ALL
)
SELECT * EXCLUDE (step) FROM ranks WHERE step = 20
