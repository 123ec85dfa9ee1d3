-- uses: recorded_risks
SELECT assessment_level, risk_rating, count(*) AS assessments, avg(risk_score) AS mean_score,
    median(risk_score) AS median_score, avg((risk_score >= 8)::INT) AS high_share,
    count(*) FILTER (risk_score < 1 OR risk_score > 10) AS out_of_range
FROM recorded_risks WHERE risk_score IS NOT NULL GROUP BY ALL
