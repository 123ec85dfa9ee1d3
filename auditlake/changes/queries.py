"""Finding history queries over a register folder's update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.changes import history
from auditlake.sources.folders import read_source, read_updates
from auditlake.sources.warehouse import Warehouse


def finding_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each finding's status, severity, RAG status and due date."""
    versions = history.build_version_history(
        history.clean_updates(read_updates(spark, folder))
    )
    return Warehouse.temporary(spark).materialize_table(versions, "finding_history")


def finding_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise finding status transitions and the mean time spent in the previous status."""
    return history.summarise_status_transitions(
        history.clean_updates(read_updates(spark, folder))
    )


def due_date_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return findings with due date extensions, which can keep them from being flagged as overdue."""
    return history.find_due_date_extensions(
        history.clean_updates(read_updates(spark, folder))
    )


def findings_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return findings that were added, removed or changed between the extract and the latest update."""
    return history.build_change_report(
        read_source(spark, folder, "findings"), read_updates(spark, folder)
    )
