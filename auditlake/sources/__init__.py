"""Readers and writers for CSV extracts, Parquet copies, lineage, the load log and persisted tables."""
