"""Data quality: source profiling, rows dropped by the pipeline, and issues that would distort the reports."""
