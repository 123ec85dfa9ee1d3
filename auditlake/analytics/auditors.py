"""Auditor workload metrics: scorecards, double booking and management rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lead,
    struct,
)

from auditlake.functions.columns import sum_or_zero
from auditlake.operators.graphs import shortest_paths, aggregate_subtrees
from auditlake.operators.joins import skew_aware_join, union_all
from auditlake.plans.silver import filter_not_null
from auditlake.sources.scratch import materialise

_WORKLOAD_METRICS = ("audits_led", "overdue_findings")
_TEAM_METRICS = ("staff", *_WORKLOAD_METRICS)


def build_scorecard(
    auditors: DataFrame, audits: DataFrame, findings: DataFrame
) -> DataFrame:
    """Count each auditor's distinct audits led, entities audited and findings raised, defaulting to zero."""
    led_audits = audits.where("audit_id IS NOT NULL").withColumnRenamed(
        "lead_auditor_id", "auditor_id"
    )
    audit_counts = led_audits.groupBy("auditor_id").agg(
        count_distinct("audit_id").alias("audits_led"),
        count_distinct("entity_id").alias("entities_audited"),
        count_distinct(
            expr("IF(audit_rating = 'Unsatisfactory', audit_id, NULL)")
        ).alias("unsatisfactory_audits"),
    )
    distinct_findings = findings.select(
        "finding_id", "audit_id", "finding_rag_status", "is_overdue"
    ).distinct()
    finding_counts = (
        skew_aware_join(
            distinct_findings,
            led_audits.select("audit_id", "auditor_id").distinct(),
            "audit_id",
        )
        .groupBy("auditor_id", "finding_id")
        .agg(
            expr("bool_or(finding_rag_status = 'Amber') AS is_amber"),
            expr("bool_or(is_overdue) AS is_overdue"),
        )
        .groupBy("auditor_id")
        .agg(
            count("*").alias("findings_raised"),
            count_if("is_amber").alias("amber_findings"),
            count_if("is_overdue").alias("overdue_findings"),
        )
    )
    scorecard = auditors.where("auditor_id IS NOT NULL").select("auditor_id").distinct()
    scorecard = scorecard.join(audit_counts, "auditor_id", "left")
    return scorecard.join(finding_counts, "auditor_id", "left").fillna(0)


def compute_double_booking(audits: DataFrame) -> DataFrame:
    """Compute each lead auditor's busy days, overbooked days and peak number of concurrent audits.

    Uses a sweep line over start and end events netted per day, which avoids a self-join or exploding
    audits into one row per day. Cancelled audits are excluded.
    """
    required_cols = [
        "lead_auditor_id",
        "audit_id",
        "actual_start_date",
        "actual_end_date",
    ]
    engagements = (
        filter_not_null(audits, required_cols)
        .where(
            "audit_status IS DISTINCT FROM 'Cancelled' AND actual_end_date >= actual_start_date"
        )
        .select(*required_cols)
        .distinct()
    )
    events_expr = (
        "stack(2, actual_start_date, 1, actual_end_date + 1, -1) AS (day, change)"
    )
    auditor_window = Window.partitionBy("lead_auditor_id").orderBy("day")
    load = col("load")
    return (
        engagements.selectExpr("lead_auditor_id", events_expr)
        .groupBy("lead_auditor_id", "day")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS started"))
        .withColumn("load", F.sum("change").over(auditor_window))
        .withColumn("days", datediff(lead("day").over(auditor_window), "day"))
        .groupBy("lead_auditor_id")
        .agg(
            F.sum("started").alias("engagements"),
            sum_or_zero("days", load > 0).alias("busy_days"),
            sum_or_zero("days", load > 1).alias("overbooked_days"),
            F.max(load).alias("peak_load"),
            expr("min(struct(-load, day)).day AS peak_date"),
        )
    )


def build_management_rollup(
    auditors: DataFrame, audits: DataFrame, findings: DataFrame
) -> DataFrame:
    """Roll up headcount, audits and overdue findings over each manager's direct and indirect reports.

    People are keyed by name. A person may have several managers, and reporting lines may contain cycles.

    If a manager's reports form a tree and share no work items, subtree aggregation gives the totals. Other
    managers are flagged ``is_tangled`` because summing could double count. Only flagged managers are joined
    to their descendants, with each unflagged subtree collapsed into a single pre-aggregated node.
    """
    edges = auditors.where(
        "auditor_name != '' AND manager != '' AND auditor_name != manager"
    )
    edges = materialise(edges.selectExpr("auditor_name AS name", "manager").distinct())
    exclusive_counts, shared_items = _split_exclusive_and_shared_work(
        auditors, audits, findings
    )
    people = _with_team_totals(edges, exclusive_counts, shared_items)

    subtree_totals = people.where("NOT is_tangled").selectExpr(
        "name AS manager",
        *[f"team.{metric} - {metric} AS {metric}" for metric in _TEAM_METRICS],
        "team.height AS levels",
    )
    flagged_managers = people.where("is_tangled").selectExpr("name AS manager")
    paths = shortest_paths(
        skew_aware_join(edges, flagged_managers, "manager", how="semi").toDF(
            "source", "target"
        )
    )
    paths = paths.toDF("name", "manager", "distance")
    descendant_totals = skew_aware_join(paths, people, "name").selectExpr(
        "manager",
        *[
            f"IF(is_tangled, {metric}, team.{metric}) AS {metric}"
            for metric in _TEAM_METRICS
        ],
        "distance + IF(is_tangled, 0, team.height) AS levels",
    )
    shared_counts = _count_work_items(
        skew_aware_join(shared_items, paths, "name")
        .select("manager", "kind", "item")
        .distinct(),
        "manager",
    )
    direct_report_counts = people.selectExpr("name AS manager", "direct_reports")
    return (
        union_all(
            [subtree_totals, descendant_totals, shared_counts, direct_report_counts],
            fill_missing=True,
        )
        .groupBy("manager")
        .agg(
            *[
                sum_or_zero(metric).alias(metric)
                for metric in ("staff", "direct_reports")
            ],
            F.max("levels").alias("levels"),
            *[sum_or_zero(metric).alias(metric) for metric in _WORKLOAD_METRICS],
        )
        .where("direct_reports > 0")
    )


def _split_exclusive_and_shared_work(
    auditors: DataFrame, audits: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return per-person counts of exclusive audits and overdue findings, and the shared ones unaggregated."""
    auditor_names = auditors.selectExpr(
        "auditor_id AS lead_auditor_id", "auditor_name AS name"
    ).distinct()
    led_audits = (
        audits.where("audit_id IS NOT NULL")
        .select("audit_id", "lead_auditor_id")
        .distinct()
    )
    led_audits = (
        skew_aware_join(
            led_audits, auditor_names.where("name != ''"), "lead_auditor_id"
        )
        .select("name", "audit_id")
        .distinct()
    )
    overdue = findings.where("is_overdue").select("finding_id", "audit_id").distinct()
    overdue = (
        skew_aware_join(overdue, led_audits, "audit_id")
        .selectExpr("name", "'overdue_findings'", "finding_id")
        .distinct()
    )
    assignments = materialise(
        led_audits.selectExpr("name", "'audits_led' AS kind", "audit_id AS item").union(
            overdue
        )
    )
    assignee_counts = assignments.groupBy("kind", "item").agg(
        count("*").alias("people"), F.min("name").alias("name")
    )
    shared_items = materialise(
        skew_aware_join(
            assignments, assignee_counts.where("people > 1"), "kind", "item", how="semi"
        )
    )
    return _count_work_items(assignee_counts.where("people = 1"), "name"), shared_items


def _count_work_items(items: DataFrame, group_col: str) -> DataFrame:
    return items.groupBy(group_col).agg(
        *[count_if(col("kind") == metric).alias(metric) for metric in _WORKLOAD_METRICS]
    )


def _with_team_totals(
    edges: DataFrame, exclusive_counts: DataFrame, shared_items: DataFrame
) -> DataFrame:
    """Return each person's own metrics, their subtree totals in ``team`` and the ``is_tangled`` flag."""
    parents = edges.groupBy("name").agg(
        expr("IF(count(*) = 1, min(manager), NULL) AS parent")
    )
    multi_path_nodes = (
        parents.where("parent IS NULL")
        .select("name")
        .union(shared_items.select("name"))
        .distinct()
    )
    partial_dfs = [
        parents,
        exclusive_counts,
        edges.selectExpr("manager AS name", "1L AS direct_reports"),
        skew_aware_join(edges, multi_path_nodes, "name", how="semi").selectExpr(
            "manager AS name", "1L AS forks"
        ),
    ]
    sum_exprs = [
        sum_or_zero(metric).alias(metric)
        for metric in (*_WORKLOAD_METRICS, "direct_reports", "forks")
    ]
    people = union_all(partial_dfs, fill_missing=True).groupBy("name")
    people = materialise(
        people.agg(F.max("parent").alias("parent"), expr("1L AS staff"), *sum_exprs)
    )
    team_totals = aggregate_subtrees(
        people.withColumnRenamed("name", "node"), [*_TEAM_METRICS, "forks"]
    ).select(
        col("node").alias("name"),
        struct(*_TEAM_METRICS, "height").alias("team"),
        expr("on_cycle OR forks > 0 AS is_tangled"),
    )
    return materialise(people.join(team_totals, "name"))
