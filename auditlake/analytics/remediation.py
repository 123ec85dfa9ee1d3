"""Time-to-close metrics and retest sampling for findings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    product,
    sha2,
)

from auditlake.functions.dates import days_between, quarter_start
from auditlake.operators.ordered import OrderedGroups
from auditlake.sources.scratch import materialise

# Sampling interval by severity: one in every N closed findings is retested.
RETEST_SAMPLING_INTERVALS = {
    "Critical": 1,
    "High": 4,
    "Medium": 20,
    "Low": 20,
    "Unknown": 20,
}


def summarise_remediation_times(findings: DataFrame, as_of: date) -> DataFrame:
    """Compute mean and percentile days to close, and the on-time rate, by severity and closure quarter.

    Percentiles are exact. They use a histogram of ``days_open``, whose size is bounded by the date range.
    """
    group_cols = ("finding_severity", "quarter_start")
    return (
        findings.where(
            (col("finding_status") == "Closed") & (col("closed_date") <= as_of)
        )
        .withColumn("quarter_start", quarter_start("closed_date"))
        .groupBy(*group_cols, "days_open")
        .agg(
            expr("count(*) AS closed"),
            expr("count(due_date) AS with_due_date"),
            expr("count_if(closed_date <= due_date) AS on_time"),
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(closed) AS closed"),
            expr("sum(days_open * closed) / sum(closed) AS mean_days"),
            expr("percentile(days_open, 0.5, closed) AS median_days"),
            expr("percentile(days_open, 0.9, closed) AS p90_days"),
            expr("try_divide(sum(on_time), sum(with_due_date)) AS on_time_share"),
        )
    )


def estimate_closure_survival(findings: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of findings by severity, at each age with a closure.

    Findings still open on ``as_of`` are right-censored: they count as at risk up to their age on that
    date. This avoids the optimistic bias of using only closed findings.
    """
    age_asc_window = Window.partitionBy("finding_severity").orderBy("age_days")
    age_desc_window = Window.partitionBy("finding_severity").orderBy(desc("age_days"))
    age = days_between("opened_date", least("closed_date", lit(as_of)))
    return (
        findings.where(col("opened_date") <= as_of)
        .groupBy("finding_severity", age.alias("age_days"))
        .agg(
            count("*").alias("leaving"),
            count_if(col("closed_date") <= as_of).alias("closures"),
        )
        .withColumn("at_risk", F.sum("leaving").over(age_desc_window))
        .where("closures > 0")
        .withColumn(
            "still_open_share",
            product(expr("1 - closures / at_risk")).over(age_asc_window),
        )
        .select(
            "finding_severity", "age_days", "at_risk", "closures", "still_open_share"
        )
    )


def estimate_days_open_quantiles(
    findings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate ``days_open`` quantiles by status, severity and RAG status, with rank error 1 / ``accuracy``."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    approx_quantiles = percentile_approx(
        "days_open", list(quantiles.values()), accuracy
    )
    return (
        findings.groupBy("finding_status", "finding_severity", "finding_rag_status")
        .agg(count("*").alias("row_count"), approx_quantiles.alias("days"))
        .withColumns(
            {col_name: get("days", index) for index, col_name in enumerate(quantiles)}
        )
        .drop("days")
    )


def sample_findings_for_retest(
    current_findings: DataFrame,
    year: int,
    sampling_intervals: Mapping[str, int] = RETEST_SAMPLING_INTERVALS,
) -> DataFrame:
    """Draw a reproducible sample of the findings closed in ``year``, stratified by severity.

    Each stratum is sorted by the SHA-256 digest of ``retest-<year>:<finding_id>``, and its first
    ``sample_size`` rows are selected.
    """
    digest = sha2(concat(lit(f"retest-{year}:"), "finding_id"), 256)
    closed_findings = current_findings.where(
        f"finding_status = 'Closed' AND year(closed_date) = {year:d}"
    )
    population = materialise(
        closed_findings.select(
            "finding_id", "audit_id", "finding_severity", digest.alias("digest")
        )
    )
    interval_map = map_from_arrays(
        lit(list(sampling_intervals)), lit(list(sampling_intervals.values()))
    )
    strata = population.groupBy("finding_severity").agg(
        count("*").alias("stratum_size")
    )
    sample_size = ceil(col("stratum_size") / interval_map[col("finding_severity")])
    ordered_population = OrderedGroups.of(population, ["finding_severity"], ["digest"])
    return (
        ordered_population.with_position("draw_no")
        .rows()
        # Safe to broadcast: at most one row per normalised severity.
        .join(
            broadcast(strata.withColumn("sample_size", sample_size)), "finding_severity"
        )
        .where("draw_no <= sample_size")
        .select(
            "finding_id",
            "audit_id",
            "finding_severity",
            "draw_no",
            "sample_size",
            "stratum_size",
        )
    )
