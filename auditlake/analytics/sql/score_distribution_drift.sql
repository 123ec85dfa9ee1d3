-- uses: recorded_risks, reporting_day
WITH scored AS (
    SELECT risk_category, least(floor(risk_score), 9) AS own_band, as_of - assessment_date <= 90 AS is_current,
        as_of - assessment_date BETWEEN 360 AND 450 AS is_past
    FROM recorded_risks, reporting_day WHERE risk_score BETWEEN 1 AND 10 AND (is_current OR is_past)
), shares AS (
    SELECT risk_category, count(*) FILTER (is_current) AS current_rows, count(*) FILTER (is_past) AS past_rows,
        (count(*) FILTER (is_current AND own_band = band) + 1) / (current_rows + 9) AS now,
        (count(*) FILTER (is_past AND own_band = band) + 1) / (past_rows + 9) AS past
    FROM scored, generate_series(1, 9) AS bands(band) GROUP BY risk_category, band
)
SELECT risk_category, current_rows, past_rows, sum((now - past) * ln(now / past)) AS stability_index
FROM shares GROUP BY ALL
