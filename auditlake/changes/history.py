"""Change history of findings, derived from the update feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from auditlake.changes.store import UPDATE_ORDER, get_latest_updates
from auditlake.functions.codes import RAG_SPELLINGS
from auditlake.functions.columns import all_matching_labels, first_matching_label
from auditlake.functions.dates import days_between
from auditlake.operators.joins import skew_aware_join, prefilter_by_keys
from auditlake.operators.ordered import OrderedGroups
from auditlake.plans.silver import clean_source, silver_findings, with_normalised_codes
from auditlake.quality.master_data import get_latest_values
from auditlake.sources.scratch import materialise

# A change in a tracked column creates a new version; the change report diffs the compared columns.
TRACKED_COLUMNS = (
    "finding_status",
    "finding_severity",
    "finding_rag_status",
    "due_date",
)
COMPARED_COLUMNS = (
    "audit_id",
    "finding_status",
    "finding_severity",
    "finding_rag_status",
    "opened_date",
    "due_date",
    "closed_date",
    "owner",
)


def clean_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null finding id, then clean and normalise the rest like findings, without validation.

    The other functions in this module expect this output as their ``updates`` argument.
    """
    updates = clean_source(
        "findings", updates.where("finding_id IS NOT NULL"), carry=UPDATE_ORDER
    )
    return with_normalised_codes(updates)


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each finding's tracked columns, with version numbers and validity periods."""
    return (
        _filter_changed_updates(updates, *TRACKED_COLUMNS)
        .with_position("version_no")
        .with_next("next", "changed_at")
        .rows()
        .selectExpr(
            "finding_id",
            "version_no",
            "update_id",
            *TRACKED_COLUMNS,
            "changed_at AS valid_from",
            "next.changed_at AS valid_to",
            "next IS NULL AS is_current",
        )
    )


def summarise_status_transitions(updates: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the mean time spent in the previous status."""
    duration_seconds = "CAST(changed_at - entered.changed_at AS decimal(24,6))"
    return (
        _filter_changed_updates(updates, "finding_status")
        .with_previous("entered", "finding_status", "changed_at")
        .rows()
        .where("entered IS NOT NULL")
        .groupBy(
            expr("entered.finding_status AS from_status"),
            expr("finding_status AS to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("finding_id").alias("findings"),
            expr(
                f"double(sum({duration_seconds})) / count(*) / 3600 AS mean_stay_hours"
            ),
        )
    )


def find_due_date_extensions(updates: DataFrame) -> DataFrame:
    """Summarise due date extensions per finding: count, days added, and how many were made when past due."""
    sort_key = f"struct({', '.join(UPDATE_ORDER)})"
    return (
        _deduplicate_and_order(updates, "due_date")
        .where("due_date IS NOT NULL")
        .with_previous("previous", "due_date")
        .rows()
        .withColumn("added", days_between("previous.due_date", "due_date"))
        .groupBy("finding_id")
        .agg(
            expr("count_if(added > 0) AS extensions"),
            expr("sum(added) FILTER (WHERE added > 0) AS days_added"),
            expr(
                "count_if(added > 0 AND date(changed_at) > previous.due_date) AS after_due"
            ),
            expr(f"min_by(due_date, {sort_key}) AS first_due_date"),
            expr(f"max_by(due_date, {sort_key}) AS last_due_date"),
        )
        .where("extensions > 0")
    )


def filter_known_rag_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with a known RAG status and select the columns :func:`find_rag_escalations` needs."""
    rag_updates = updates.where(col("finding_rag_status").isin(*RAG_SPELLINGS))
    return rag_updates.select("finding_id", *UPDATE_ORDER, "finding_rag_status")


def find_rag_escalations(rag_updates: DataFrame) -> DataFrame:
    """Return the rows from :func:`filter_known_rag_updates` where a finding's RAG status worsened."""
    best_to_worst = lit(list(RAG_SPELLINGS))
    from_rank, to_rank = (
        array_position(best_to_worst, col(name)) for name in ("from_rag", "to_rag")
    )
    return (
        _deduplicate_and_order(rag_updates, "finding_rag_status")
        .with_previous("previous", "finding_rag_status", "changed_at")
        .rows()
        .selectExpr(
            "update_id",
            "finding_id",
            "changed_at",
            "previous.finding_rag_status AS from_rag",
            "finding_rag_status AS to_rag",
            "previous.changed_at AS previous_changed_at",
        )
        .where(to_rank > from_rank)
    )


def build_change_report(raw_findings: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Diff an extract against the latest updates, labelling findings as added, changed or removed.

    Only updated findings are compared, each using its latest valid row. A finding counts as removed
    if its latest update is invalid.
    """
    updated_ids = materialise(raw_updates.select("finding_id").distinct())
    # date.max is a placeholder: no compared column depends on the as-of date.
    before = silver_findings(
        prefilter_by_keys(raw_findings, updated_ids, "finding_id"), date.max, carry=()
    )
    before = skew_aware_join(
        get_latest_values(before, *COMPARED_COLUMNS),
        updated_ids,
        "finding_id",
        how="semi",
    )
    after = silver_findings(get_latest_updates(raw_updates), date.max, carry=())
    old = before.select("finding_id", struct(*COMPARED_COLUMNS).alias("old"))
    new = after.select("finding_id", struct(*COMPARED_COLUMNS).alias("new"))
    change_kind = first_matching_label(
        {"added": isnull("old"), "removed": isnull("new")}, "changed"
    )
    change_flags = {
        name: expr(f"old.{name} IS DISTINCT FROM new.{name}")
        for name in COMPARED_COLUMNS
    }
    return (
        old.join(new, "finding_id", "full")
        .where("old IS DISTINCT FROM new")
        .withColumn("change_kind", change_kind)
        .withColumn(
            "changed_columns",
            when(col("change_kind") == "changed", all_matching_labels(change_flags)),
        )
        .selectExpr(
            "finding_id",
            "change_kind",
            "changed_columns",
            "old.finding_status AS status_before",
            "new.finding_status AS status_after",
            "old.finding_rag_status AS rag_before",
            "new.finding_rag_status AS rag_after",
        )
    )


def _deduplicate_and_order(updates: DataFrame, *columns: str) -> OrderedGroups:
    """Order each finding's updates by event time and deduplicate redelivered ones."""
    selected = updates.select("finding_id", *UPDATE_ORDER, *columns)
    return OrderedGroups.of(selected, ["finding_id"], UPDATE_ORDER).distinct()


def _filter_changed_updates(updates: DataFrame, *columns: str) -> OrderedGroups:
    """Keep each finding's first update and every later update that changes any of ``columns``."""
    ordered = _deduplicate_and_order(updates, *columns).with_previous(
        "previous", *columns
    )
    return ordered.where(~equal_null(col("previous"), struct(*columns)))
