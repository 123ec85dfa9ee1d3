"""Outstanding findings: overdue ageing, owner rankings and daily backlog."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    upper,
)

from auditlake.functions.ageing import age_band
from auditlake.functions.codes import RAG_SPELLINGS, UNKNOWN
from auditlake.functions.dates import days_between
from auditlake.operators.joins import skew_aware_join, union_all
from auditlake.operators.ranking import top_n_per_group


def get_overdue_by_unit(
    findings: DataFrame, audits: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return each distinct overdue finding once per business unit linked to its audit."""
    unit_lookup = entities.select("entity_id", "business_unit").distinct()
    unit_lookup = skew_aware_join(
        audits.select("audit_id", "entity_id").distinct(), unit_lookup, "entity_id"
    )
    overdue = findings.where("is_overdue").select(
        "finding_id",
        "audit_id",
        "finding_severity",
        "finding_rag_status",
        "owner",
        "due_date",
    )
    return skew_aware_join(
        overdue.distinct(), unit_lookup.drop("entity_id").distinct(), "audit_id"
    )


def summarise_overdue_ageing(overdue: DataFrame, as_of: date) -> DataFrame:
    """Count distinct findings from :func:`get_overdue_by_unit` by unit, severity and days-overdue band."""
    group_cols = ("business_unit", "finding_severity", "age_band")
    return (
        overdue.withColumn("days", days_between("due_date", lit(as_of)))
        .withColumn("age_band", age_band("days"))
        .groupBy(*group_cols, "finding_id")
        .agg(
            expr("bool_or(finding_rag_status = 'Amber') AS is_amber"),
            expr("bool_or(finding_rag_status = 'Red') AS is_red"),
            F.max("days").alias("days"),
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("findings"),
            count_if("is_amber").alias("amber_findings"),
            count_if("is_red").alias("red_findings"),
            F.max("days").alias("max_days_overdue"),
        )
    )


def rank_overdue_owners(overdue: DataFrame, limit: int = 10) -> DataFrame:
    """Return each unit's top ``limit`` owners by finding count in :func:`get_overdue_by_unit`.

    Owner names are matched case-insensitively. Ties are broken by oldest due date, then by name.
    """
    owner_counts = (
        overdue.where("owner != ''")
        .groupBy("business_unit", upper("owner").alias("owner_key"))
        .agg(
            count_distinct("finding_id").alias("overdue_findings"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )
    order_cols = [desc("overdue_findings"), "oldest_due_date", "owner_key"]
    top_owners = top_n_per_group(
        owner_counts, ["business_unit"], order_cols, limit, "owner_rank"
    )
    return top_owners.select(
        "business_unit",
        "owner_key",
        "owner_rank",
        "overdue_findings",
        "oldest_due_date",
    )


def compute_daily_backlog(
    findings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count opened, closed, outstanding and past-due findings per day and RAG status.

    Each finding is unpivoted into at most four dated events, which avoids one row per open day. The
    backlog is a running total of the daily event counts. It is based on dates and ignores ``finding_status``.
    """
    past_due_date_expr = "greatest(opened_date, due_date + 1)"
    is_ever_late = f"due_date IS NOT NULL AND (closed_date IS NULL OR closed_date > {past_due_date_expr})"
    event_date_exprs = {
        "opened": "opened_date",
        "closed": "closed_date",
        "fell_due": f"CASE WHEN {is_ever_late} THEN {past_due_date_expr} END",
        "closed_late": f"CASE WHEN {is_ever_late} THEN closed_date END",
    }
    # Clamp earlier events to the day before start_date so they form the opening balance.
    opening_balance_date = lit(start_date - timedelta(days=1))
    events = (
        findings.withColumns(
            {event: expr(date_expr) for event, date_expr in event_date_exprs.items()}
        )
        .unpivot("finding_rag_status", list(event_date_exprs), "event", "backlog_date")
        .where(col("backlog_date") <= end_date)
        .withColumn("backlog_date", greatest("backlog_date", opening_balance_date))
    )
    date_spine = (
        findings.sparkSession.range(1, numPartitions=1)
        .select(explode(sequence(lit(start_date), lit(end_date))).alias("backlog_date"))
        .withColumn("finding_rag_status", explode(lit([*RAG_SPELLINGS, UNKNOWN])))
    )
    cumulative_window = Window.partitionBy("finding_rag_status").orderBy("backlog_date")
    return (
        union_all([events, date_spine], fill_missing=True)
        .groupBy("backlog_date", "finding_rag_status")
        .agg(
            *[
                expr(f"count_if(event = '{event}') AS {event}")
                for event in event_date_exprs
            ]
        )
        .withColumn("backlog", F.sum(expr("opened - closed")).over(cumulative_window))
        .withColumn(
            "past_due", F.sum(expr("fell_due - closed_late")).over(cumulative_window)
        )
        .where(col("backlog_date") >= start_date)
        .drop("fell_due", "closed_late")
    )
