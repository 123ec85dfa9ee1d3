-- uses: daily_peaks
SELECT entity_id, risk_id, min(day) AS spell_start, max(day) AS last_high_date, count(*) AS high_days,
    max(score) AS peak_score, cleared_date
FROM (
    SELECT *, min(day) FILTER (score < 8) OVER (PARTITION BY entity_id, risk_id ORDER BY day DESC) AS cleared_date
    FROM daily_peaks
)
WHERE score >= 8 GROUP BY ALL
