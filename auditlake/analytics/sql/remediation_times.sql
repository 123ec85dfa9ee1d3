-- uses: silver_findings, reporting_day
SELECT finding_severity, date_trunc('quarter', closed_date)::DATE AS quarter_start, count(*) AS closed,
    avg(days_open) AS mean_days, quantile_cont(days_open, 0.5) AS median_days,
    quantile_cont(days_open, 0.9) AS p90_days, avg((closed_date <= due_date)::INT) AS on_time_share
FROM silver_findings, reporting_day WHERE finding_status = 'Closed' AND closed_date <= as_of GROUP BY ALL
