-- uses: dashboard_filter_options
SELECT * FROM dashboard_filter_options
