"""Build the warehouse layers and run the end-to-end pipeline from CSV extracts to headline metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from auditlake.concurrency import run_concurrently
from auditlake.functions.dates import reporting_date
from auditlake.operators.joins import skew_aware_join, union_all
from auditlake.plans.amber_report import AMBER_REPORT, amber_findings
from auditlake.plans.bronze import ingest, require_logged_batches
from auditlake.plans.dashboard import DIMENSIONS, kpi_aggregates
from auditlake.plans.register import Register
from auditlake.plans.risk_report import RISK_REPORT, entity_risk_evolution
from auditlake.plans.silver import silver_table
from auditlake.sources.files import scan_parquet
from auditlake.sources.folders import table_path, fill_missing_batch
from auditlake.sources.lineage import Batch
from auditlake.sources.schemas import SOURCES
from auditlake.sources.warehouse import Warehouse

GOLD_REPORTS = {AMBER_REPORT: amber_findings, RISK_REPORT: entity_risk_evolution}
TABLES = (*(f"silver_{source}" for source in SOURCES), *GOLD_REPORTS)
LAYERS = ("silver", "gold")
#: The sources whose silver tables each report depends on.
REPORT_SOURCES = {
    AMBER_REPORT: (
        "findings",
        "finding_risks",
        "audits",
        "auditable_entities",
        "auditors",
    ),
    RISK_REPORT: (
        "findings",
        "finding_risks",
        "audit_risks",
        "audits",
        "auditable_entities",
    ),
}

# Control metric name -> (required column, aggregate expression, SQL type).
_CONTROL_METRICS = {
    "days_open_sum": ("days_open", "coalesce(sum(days_open), 0)", "bigint"),
    "overdue_rows": ("is_overdue", "count_if(is_overdue)", "bigint"),
    "deteriorating": (
        "risk_trend_direction",
        "count_if(risk_trend_direction = 'Deteriorating')",
        "bigint",
    ),
    "reporting_date": ("reporting_date", "max(reporting_date)", "date"),
}

logger = logging.getLogger(__name__)


class BuildResult(NamedTuple):
    """Result of rebuilding a table: ``built``, or ``failed`` or ``skipped`` with a reason."""

    status: str
    reason: str = ""


def full_refresh(
    raw_dir: str,
    bronze_dir: str,
    warehouse: Warehouse,
    as_of: date | None = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Ingest the extracts, rebuild every table, and return the result of :func:`compute_headline_metrics`.

    ``as_of`` defaults to today in UTC. It is resolved up front so that all tables use the same date
    even if the run crosses midnight.
    """
    as_of = reporting_date(as_of)
    ingest(warehouse.spark, raw_dir, bronze_dir, batch)
    build_silver(bronze_dir, warehouse, as_of)
    build_gold(warehouse, as_of)
    return compute_headline_metrics(warehouse)


def rebuild(
    bronze_dir: str,
    warehouse: Warehouse,
    as_of: date | None = None,
    layers: Sequence[str] = LAYERS,
) -> dict[str, BuildResult]:
    """Rebuild the given layers, continuing past table failures, and return the results by table name.

    A table whose write fails keeps its published data, and its downstream reports are skipped and
    keep theirs. To recover, rerun the rebuild. If ``as_of`` is omitted, silver ageing is computed as
    of today in UTC; gold always uses the reporting date of the stored silver layer.
    """
    results: dict[str, BuildResult] = {}

    def build_tables(
        build_fn: Callable[[str], object], table_names: Iterable[str]
    ) -> None:
        def try_build(name: str) -> BuildResult:
            try:
                build_fn(name)
            except (PySparkException, Py4JJavaError, OSError) as error:
                reason = (
                    str(getattr(error, "java_exception", error))
                    .strip()
                    .partition("\n")[0]
                )
                logger.error("Rebuilding %s failed: %s", name, reason)
                return BuildResult("failed", reason)
            return BuildResult("built")

        results.update(run_concurrently(warehouse.spark, try_build, table_names))

    if "silver" in layers:
        as_of, bronze_dfs = reporting_date(as_of), _read_validated_bronze(
            bronze_dir, warehouse, SOURCES
        )
        sources = {f"silver_{source}": source for source in SOURCES}
        build_tables(
            lambda name: _write_silver_table(
                sources[name], bronze_dfs[sources[name]], warehouse, as_of
            ),
            sources,
        )
    if "gold" in layers:
        failed_tables = {
            name for name, result in results.items() if result.status == "failed"
        }
        for report, inputs in REPORT_SOURCES.items():
            if failed_inputs := sorted(
                failed_tables & {f"silver_{source}" for source in inputs}
            ):
                results[report] = BuildResult(
                    "skipped", f"It reads {', '.join(failed_inputs)}."
                )
        ready_reports = [report for report in GOLD_REPORTS if report not in results]
        build_tables(
            lambda report: build_gold(warehouse, as_of, [report]), ready_reports
        )
    return results


def build_silver(
    bronze_dir: str, warehouse: Warehouse, as_of: date, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Overwrite the silver tables from bronze and return the stored tables, keyed by source.

    Bronze dates and scores may be typed or strings. Raises if bronze contains an unfinished load.
    """
    bronze_dfs = _read_validated_bronze(bronze_dir, warehouse, sources)
    return run_concurrently(
        warehouse.spark,
        lambda name: _write_silver_table(name, bronze_dfs[name], warehouse, as_of),
        sources,
    )


def _read_validated_bronze(
    bronze_dir: str, warehouse: Warehouse, sources: Sequence[str]
) -> dict[str, DataFrame]:
    spark = warehouse.spark
    bronze_dfs = run_concurrently(
        spark,
        lambda source: scan_parquet(spark, table_path(bronze_dir, source)),
        sources,
    )
    require_logged_batches(spark, bronze_dir, bronze_dfs.values())
    return bronze_dfs


def _write_silver_table(
    source: str, bronze_df: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    silver_df = silver_table(
        source, fill_missing_batch(bronze_df, Batch.first(as_of)), as_of
    )
    return warehouse.materialize_table(silver_df, f"silver_{source}", as_of)


def build_gold(
    warehouse: Warehouse,
    as_of: date | None = None,
    reports: Sequence[str] = tuple(GOLD_REPORTS),
) -> dict[str, DataFrame]:
    """Overwrite the gold reports from the silver tables and return the stored reports, keyed by name.

    Reports use the silver layer's reporting date. Raises if ``as_of`` differs from that date.
    """
    register = Register.from_warehouse(warehouse, as_of)

    def build_report(name: str) -> DataFrame:
        return warehouse.materialize_table(
            GOLD_REPORTS[name](register), name, register.as_of
        )

    return run_concurrently(warehouse.spark, build_report, reports)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's layer, row count, column count and distinct non-null key count."""

    def summarize_table(name: str) -> DataFrame:
        table = warehouse.scan_table(name)
        return table.selectExpr(
            f"'{name}' AS table_name",
            f"'{name.partition('_')[0]}' AS layer",
            "count(*) AS row_count",
            f"{len(table.columns)}L AS column_count",
            f"count(DISTINCT {table.columns[0]}) AS distinct_keys",
        )

    return union_all(map(summarize_table, TABLES))


def compute_control_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute each stored table's row count and the metrics that indicate its reporting date.

    A metric is null for tables that lack its required column.
    """

    def compute_table_metrics(name: str) -> DataFrame:
        table = warehouse.scan_table(name)
        return table.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            *[
                f"CAST({agg_expr if column in table.columns else 'NULL'} AS {sql_type}) AS {metric}"
                for metric, (column, agg_expr, sql_type) in _CONTROL_METRICS.items()
            ],
        )

    return union_all(map(compute_table_metrics, TABLES))


def compute_headline_metrics(warehouse: Warehouse) -> DataFrame:
    """Aggregate both gold reports by business unit and region, treating null as its own group."""
    entity_count, *sum_aggs = kpi_aggregates()
    deteriorating_count = expr(
        "count_if(risk_trend_direction = 'Deteriorating') AS deteriorating"
    )
    risk_totals = (
        warehouse.scan_table(RISK_REPORT)
        .groupBy(*DIMENSIONS)
        .agg(entity_count, deteriorating_count, *sum_aggs)
    )
    amber_totals = (
        warehouse.scan_table(AMBER_REPORT)
        .groupBy(*DIMENSIONS)
        .agg(
            count("*").alias("amber_rows"),
            F.sum("linked_risk_count").alias("linked_risks"),
        )
    )
    metrics = skew_aware_join(
        risk_totals, amber_totals, *DIMENSIONS, how="left", match_nulls=True
    )
    return metrics.fillna(0, ["amber_rows", "linked_risks"])
