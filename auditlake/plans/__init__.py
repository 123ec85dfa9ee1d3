"""The batch pipeline: bronze ingestion, silver tables, the two gold reports and dashboard metrics."""
