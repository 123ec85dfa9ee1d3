"""Change data capture (CDC) for findings: upserts, incremental reports and change history."""
