"""Internal-audit and risk analytics on Apache Spark.

CSV extracts of an audit register are landed as bronze Parquet, cleaned into silver tables and
summarised in gold reports. Data quality checks, analytics, incremental refreshes and streaming
jobs build on the same tables.
"""

__version__ = "0.1.0"
