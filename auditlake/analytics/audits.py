"""Audit plan analytics: delivery, coverage gaps, rating migration and lead auditor rotation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
)

from auditlake.functions.dates import days_between, quarter_start
from auditlake.functions.scores import is_high_score
from auditlake.operators.ordered import OrderedGroups
from auditlake.plans.risk_report import distinct_entity_ids
from auditlake.plans.silver import filter_not_null
from auditlake.sources.scratch import materialise

# Valid audit ratings, ordered from best to worst.
AUDIT_RATINGS = ("Satisfactory", "Needs Improvement", "Unsatisfactory")


def summarise_plan_delivery(audits: DataFrame) -> DataFrame:
    """Aggregate completions, cancellations, late starts and mean durations by planned quarter and type."""
    return (
        audits.where("planned_start_date IS NOT NULL")
        .withColumn("slip", days_between("planned_start_date", "actual_start_date"))
        .withColumn("duration", days_between("actual_start_date", "actual_end_date"))
        .groupBy(
            quarter_start("planned_start_date").alias("quarter_start"), "audit_type"
        )
        .agg(
            expr("count(*) AS audits"),
            expr("count_if(audit_status = 'Completed') AS completed"),
            expr("count_if(audit_status = 'Cancelled') AS cancelled"),
            expr("count_if(slip > 0) AS started_late"),
            expr("avg(slip) AS mean_slip_days"),
            expr("avg(duration) FILTER (WHERE duration >= 0) AS mean_duration_days"),
        )
    )


def find_coverage_gaps(
    entities: DataFrame,
    audits: DataFrame,
    assessments: DataFrame,
    as_of: date,
    max_days: int = 365,
) -> DataFrame:
    """Return active entities with no audit completed in the last ``max_days``, with high-risk counts.

    ``audit_in_hand`` indicates whether an audit is already planned or in progress.
    """
    is_completed = (col("audit_status") == "Completed") & (
        col("actual_end_date") <= as_of
    )
    coverage = audits.groupBy("entity_id").agg(
        F.max(when(is_completed, col("actual_end_date"))).alias("last_audited"),
        expr("bool_or(audit_status IN ('Planned', 'In Progress')) AS audit_in_hand"),
    )
    high_risk_counts = (
        assessments.where(is_high_score())
        .groupBy("entity_id")
        .agg(count_distinct("risk_id").alias("high_risk_count"))
    )
    return (
        distinct_entity_ids(entities.where("status = 'Active'"))
        .join(coverage, "entity_id", "left")
        .withColumn("days_since_audit", days_between("last_audited", lit(as_of)))
        .where(isnull("last_audited") | (col("days_since_audit") > max_days))
        .join(high_risk_counts, "entity_id", "left")
        .fillna({"audit_in_hand": False, "high_risk_count": 0})
        .select(
            "entity_id",
            "last_audited",
            "days_since_audit",
            "audit_in_hand",
            "high_risk_count",
        )
    )


def count_rating_migrations(audits: DataFrame) -> DataFrame:
    """Count rating transitions between consecutive completed audits of the same entity."""
    rated_audits = audits.where(col("audit_rating").isin(*AUDIT_RATINGS))
    from_rating_total = F.sum("moves").over(Window.partitionBy("from_rating"))
    return (
        _order_completed_audits(rated_audits, "audit_rating")
        .with_previous("previous", "audit_rating", "actual_end_date")
        .rows()
        .where("previous IS NOT NULL")
        .groupBy(
            expr("previous.audit_rating AS from_rating"),
            expr("audit_rating AS to_rating"),
        )
        .agg(
            count("*").alias("moves"),
            avg(days_between("previous.actual_end_date", "actual_end_date")).alias(
                "mean_gap_days"
            ),
        )
        .withColumn("move_share", col("moves") / from_rating_total)
        .select("from_rating", "to_rating", "moves", "move_share", "mean_gap_days")
    )


def find_consecutive_lead_runs(audits: DataFrame, min_audits: int = 3) -> DataFrame:
    """Find runs of at least ``min_audits`` completed audits with the same lead, an independence concern."""
    lead_changed = expr(
        "int(previous.lead_auditor_id IS DISTINCT FROM lead_auditor_id)"
    )
    runs = (
        _order_completed_audits(audits, "lead_auditor_id")
        .with_previous("previous", "lead_auditor_id")
        .with_running_total("run", lead_changed)
        .rows()
        .groupBy("entity_id", "run", "lead_auditor_id")
        .agg(
            count("*").alias("audits"),
            F.min("actual_end_date").alias("first_end_date"),
            F.max("actual_end_date").alias("last_end_date"),
        )
        .where(col("audits") >= min_audits)
    )
    numbered_runs = OrderedGroups.of(
        materialise(runs), ["entity_id"], ["run"]
    ).with_position("run_no")
    return numbered_runs.rows().select(
        "entity_id",
        "run_no",
        "lead_auditor_id",
        "audits",
        "first_end_date",
        "last_end_date",
    )


def _order_completed_audits(audits: DataFrame, value_col: str) -> OrderedGroups:
    """Return each entity's distinct completed audits, ordered by end date, audit ID and ``value_col``."""
    order_cols = ["actual_end_date", "audit_id", value_col]
    completed = audits.where("audit_status = 'Completed'").select(
        "entity_id", *order_cols
    )
    completed = filter_not_null(completed, completed.columns)
    return OrderedGroups.of(completed, ["entity_id"], order_cols).distinct()
