"""Streaming jobs that process finding updates from incoming Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from auditlake.changes.history import (
    clean_updates,
    filter_known_rag_updates,
    find_rag_escalations,
)
from auditlake.changes.reports import IncrementalReport
from auditlake.changes.store import UPDATE_ORDER, FindingsStore
from auditlake.concurrency import run_concurrently
from auditlake.functions.dates import days_between
from auditlake.operators.joins import skew_aware_join
from auditlake.plans.amber_report import filter_rag
from auditlake.plans.register import Register
from auditlake.plans.risk_report import entity_findings, distinct_entity_ids
from auditlake.plans.silver import silver_findings
from auditlake.sources.schemas import UPDATE_SCHEMA
from auditlake.sources.scratch import materialise
from auditlake.sources.tables import KeyedLog, KeyedTable
from auditlake.streaming.base import StreamingJob


class UpdateStream(StreamingJob):
    """Merge each micro-batch into a findings store and refresh its downstream reports."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        store: FindingsStore,
        reports: Sequence[IncrementalReport] = (),
    ) -> None:
        super().__init__(spark, inbox, folder)
        self.store = store
        self.reports = reports

    def refresh_reports(self) -> None:
        """Refresh all reports to the store's current version."""
        run_concurrently(self.spark, IncrementalReport.refresh, self.reports)

    def _stream(self) -> DataFrame:
        return self._arrivals(UPDATE_SCHEMA)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(materialise(batch_df, self.spark))
        self.refresh_reports()


class AmberAlerts(StreamingJob):
    """Append to ``alerts`` each update whose finding is Amber and overdue as of the update date.

    An update produces exactly one alert per registered entity of its audit, however late it is
    redelivered. Updates are deduplicated against the stored alerts, so the stream is stateless.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, register: Register
    ) -> None:
        super().__init__(spark, inbox, folder)
        self.register = register
        self.alerts = KeyedLog(spark, f"{folder}/alerts", ["update_id"])

    def _stream(self) -> DataFrame:
        change_date = to_date("changed_at")
        updates = silver_findings(
            self._arrivals(UPDATE_SCHEMA), change_date, UPDATE_ORDER
        )
        return (
            filter_rag(updates)
            .where("is_overdue")
            .withColumn("days_overdue", days_between("due_date", change_date))
            .select(
                "update_id",
                "audit_id",
                "finding_id",
                "changed_at",
                "finding_severity",
                "days_overdue",
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        entity_ids = distinct_entity_ids(self.register.entities)
        audits = skew_aware_join(
            self.register.audits, entity_ids, "entity_id", how="semi"
        )
        updates = materialise(batch_df.dropDuplicates(["update_id"]), self.spark)
        if self.alerts.parts(until=batch_id - 1):
            updates = updates.join(
                self.alerts.history(batch_id - 1, near=updates), "update_id", "anti"
            )
        alerts = entity_findings(updates, audits).select(
            "update_id",
            "entity_id",
            "finding_id",
            "changed_at",
            "finding_severity",
            "days_overdue",
        )
        self.alerts.append(batch_id, alerts)


class RagEscalations(StreamingJob):
    """Maintain ``escalations``, the updates that worsen a finding's RAG status, regardless of arrival order.

    Updates may arrive arbitrarily late, so each finding's full history is retained indefinitely. It is stored
    in Parquet rather than streaming state, where a hot key would have to fit in a single task. Each micro-batch
    recomputes the escalations of the affected findings, which may insert, update or delete rows.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        super().__init__(spark, inbox, folder)
        self.colours = KeyedLog(spark, f"{folder}/colours", ["finding_id"])
        self.escalations = KeyedTable(spark, f"{folder}/escalations", ["finding_id"])

    def _stream(self) -> DataFrame:
        return filter_known_rag_updates(clean_updates(self._arrivals(UPDATE_SCHEMA)))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.colours.append(batch_id, batch_df)
        affected_ids = self.colours.read([batch_id]).select("finding_id").distinct()
        histories = materialise(
            skew_aware_join(
                self.colours.history(near=affected_ids),
                affected_ids,
                "finding_id",
                how="semi",
            )
        )
        self.escalations.replace(find_rag_escalations(histories), affected_ids)
