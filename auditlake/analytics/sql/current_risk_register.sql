-- uses: daily_peaks, reporting_day
SELECT entity_id, risk_id, len(days) AS assessed_days, days[1] AS latest_date, scores[1] AS latest_score,
    days[2] AS previous_date, scores[2] AS previous_score, scores[1] >= 8 AS is_high, as_of - days[1] > 90 AS is_stale
FROM (
    SELECT entity_id, risk_id, as_of, list(day ORDER BY day DESC) AS days, list(score ORDER BY day DESC) AS scores
    FROM daily_peaks, reporting_day WHERE day <= as_of GROUP BY ALL
)
