-- uses: silver_findings, reporting_day
WITH lives AS (
    SELECT finding_severity, (closed_date <= as_of) IS TRUE AS closes, if(closes, closed_date, as_of) - opened_date AS age
    FROM silver_findings, reporting_day WHERE opened_date <= as_of
), ages AS (
    SELECT finding_severity, age_days, count(*) FILTER (age >= age_days) AS at_risk,
        count(*) FILTER (closes AND age = age_days) AS closures
    FROM (SELECT DISTINCT finding_severity, age AS age_days FROM lives WHERE closes) JOIN lives USING (finding_severity)
    GROUP BY ALL
)
SELECT *, product(1 - closures / at_risk) OVER (PARTITION BY finding_severity ORDER BY age_days) AS still_open_share
FROM ages
