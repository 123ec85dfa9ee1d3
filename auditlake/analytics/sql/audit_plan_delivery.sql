-- uses: silver_audits
SELECT date_trunc('quarter', planned_start_date)::DATE AS quarter_start, audit_type, count(*) AS audits,
    count(*) FILTER (audit_status = 'Completed') AS completed,
    count(*) FILTER (audit_status = 'Cancelled') AS cancelled,
    count(*) FILTER (actual_start_date > planned_start_date) AS started_late,
    avg(actual_start_date - planned_start_date) AS mean_slip_days,
    avg(actual_end_date - actual_start_date) FILTER (actual_end_date >= actual_start_date) AS mean_duration_days
FROM silver_audits WHERE planned_start_date IS NOT NULL GROUP BY ALL
