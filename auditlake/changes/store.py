"""Current-state findings table: an initial extract with later updates upserted into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators.joins import with_join_hint
from auditlake.operators.ranking import max_row_per_group
from auditlake.sources.schemas import FINDING_COLUMNS
from auditlake.sources.tables import KeyedTable

# Sort key for a finding's updates: event time, then update id. Arrival order is ignored.
UPDATE_ORDER = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest raw update for each finding, ignoring updates with a null finding id."""
    updates = updates.where("finding_id IS NOT NULL").select(
        *FINDING_COLUMNS, "update_id", "changed_at"
    )
    return max_row_per_group(updates, ["finding_id"], UPDATE_ORDER)


class FindingsStore(KeyedTable):
    """Versioned table of raw findings that merges each batch of updates atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["finding_id"])

    def start_from(self, raw_findings: DataFrame) -> None:
        """Write an extract as the initial snapshot, unless the store is already initialised."""
        null_update_columns = [
            "CAST(NULL AS long) AS update_id",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
        ]
        self.snapshot(raw_findings.selectExpr(*FINDING_COLUMNS, *null_update_columns))

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates that are newer than the stored rows. Stale and duplicate updates are ignored."""
        sort_key = f"struct({', '.join(UPDATE_ORDER)})"
        stored = self.read(near=updates).where("update_id IS NOT NULL")
        stored = stored.selectExpr("finding_id", f"{sort_key} AS stored")
        candidates = get_latest_updates(updates).join(
            with_join_hint(stored), "finding_id", "left"
        )
        self.replace(
            candidates.where(f"stored IS NULL OR {sort_key} > stored").drop("stored")
        )
