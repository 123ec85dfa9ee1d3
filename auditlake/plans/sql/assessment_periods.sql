-- uses: silver_finding_risks, reporting_day
SELECT finding_risk_id, assessment_date, age <= 90 AS in_current, age BETWEEN 90 AND 180 AS in_3m,
    age BETWEEN 180 AND 270 AS in_6m, age BETWEEN 360 AND 450 AS in_12m
FROM (SELECT *, as_of - assessment_date AS age FROM silver_finding_risks, reporting_day)
