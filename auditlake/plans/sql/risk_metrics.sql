-- uses: risk_assessments, reporting_day
WITH sums AS (
    SELECT entity_id, period, count(*)::HUGEINT AS n, sum(round(risk_score * 1e6)::HUGEINT) AS units
    FROM risk_assessments, reporting_day,
        (VALUES ('current', -9999999, 90), ('3m', 90, 180), ('6m', 180, 270), ('12m', 360, 450))
            AS periods(period, newest, oldest)
    WHERE as_of - assessment_date BETWEEN newest AND oldest AND risk_score IS NOT NULL
    GROUP BY entity_id, period
), compared AS (
    SELECT past.entity_id, past.period, past.units / (past.n * 1e6) AS mean,
        now.units * past.n - past.units * now.n AS gap, now.n * past.n * 10000 AS hundredth,
        sign(gap) * (abs(gap) // hundredth + (abs(gap) % hundredth * 2 >= hundredth)::INT) / 100 AS change
    FROM sums past
    LEFT JOIN sums now ON now.entity_id IS NOT DISTINCT FROM past.entity_id AND now.period = 'current'
), counts AS (
    SELECT entity_id, count(DISTINCT risk_id) AS total_risks,
        count(DISTINCT risk_id) FILTER (risk_score >= 8) AS high_risk_count
    FROM risk_assessments GROUP BY entity_id
)
SELECT counts.entity_id,
    max(mean) FILTER (period = 'current') AS risk_score_avg_current,
    max(mean) FILTER (period = '3m') AS risk_score_avg_3m_ago,
    max(change) FILTER (period = '3m') AS risk_score_change_3m,
    max(mean) FILTER (period = '6m') AS risk_score_avg_6m_ago,
    max(change) FILTER (period = '6m') AS risk_score_change_6m,
    max(mean) FILTER (period = '12m') AS risk_score_avg_12m_ago,
    max(change) FILTER (period = '12m') AS risk_score_change_12m,
    total_risks, high_risk_count
FROM counts LEFT JOIN compared ON counts.entity_id IS NOT DISTINCT FROM compared.entity_id
GROUP BY counts.entity_id, total_risks, high_risk_count
