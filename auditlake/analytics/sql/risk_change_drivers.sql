-- uses: risk_assessments, reporting_day
WITH scores AS (
    SELECT entity_id, risk_id, as_of - assessment_date AS age, (risk_score::DECIMAL(30, 6) * 1000000)::HUGEINT AS units
    FROM risk_assessments, reporting_day
    WHERE entity_id IS NOT NULL AND risk_score IS NOT NULL AND age <= 180
), by_risk AS (
    SELECT entity_id, risk_id,
        count(*) FILTER (age <= 90) AS n_now, coalesce(sum(units) FILTER (age <= 90), 0) AS sum_now,
        count(*) FILTER (age >= 90) AS n_then, coalesce(sum(units) FILTER (age >= 90), 0) AS sum_then
    FROM scores GROUP BY ALL
), with_totals AS (
    SELECT *, sum(n_now) OVER entity AS all_now, sum(n_then) OVER entity AS all_then, sum(sum_then) OVER entity AS base
    FROM by_risk WINDOW entity AS (PARTITION BY entity_id)
), fractions AS (
    SELECT *, (sum_now * all_then - n_now * base) * all_then - (sum_then * all_then - n_then * base) * all_now AS above,
        all_now * all_then * all_then * 100 AS below
    FROM with_totals WHERE all_now > 0 AND all_then > 0
)
SELECT entity_id, risk_id, if(n_then = 0, 'new', if(n_now = 0, 'dropped', 'reassessed')) AS driver_kind,
    n_now AS assessments_current, n_then AS assessments_3m_ago,
    (sign(above) * ((2 * abs(above) + below) // (2 * below)))::DOUBLE / 10000 AS contribution
FROM fractions
