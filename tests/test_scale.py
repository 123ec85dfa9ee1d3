"""Tests for query plan properties that matter at cluster scale, which checking results alone would miss."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from auditlake.analytics import queries as analytics
from auditlake.operators.joins import skew_aware_join, prefilter_by_keys
from auditlake.plans import queries as plans
from auditlake.plans import risk_report
from auditlake.plans.amber_report import amber_findings
from auditlake.plans.register import Register
from auditlake.plans.risk_report import entity_risk_evolution
from auditlake.quality.master_data import get_latest_values, get_latest_versions
from auditlake.streaming.risks import find_early_links
from tests.registers import collect_sorted_rows, worked_example, write_register

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(LARGE_TABLE_CONF)
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "rand(0) AS x"
    )
    lookup_df = spark.range(90_000).groupBy(expr("id div 2 AS key")).count()
    totals_df = (
        skew_aware_join(facts_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum(expr("x * count")))
    )
    totals_df.collect()
    assert "skew=true" in get_query_plan(totals_df)


def test_silver_avoids_shuffles_and_prunes_columns(spark, worked_folder):
    plan = get_query_plan(
        Register.from_bronze(spark, worked_folder).findings.select("finding_id")
    )
    assert "Exchange" not in plan and "finding_description" not in plan
    assert "IsNotNull(finding_id)" in plan and "IsNotNull(audit_id)" in plan


@pytest.mark.parametrize("report", [amber_findings, entity_risk_evolution])
def test_gold_plans_have_no_single_task_bottlenecks(
    spark, worked_folder, configure, report
):
    configure(LARGE_TABLE_CONF)
    plan = get_query_plan(report(Register.from_bronze(spark, worked_folder)))
    for forbidden in (
        "Broadcast",
        "Cartesian",
        "SinglePartition",
        "Window",
        "Python",
        "finding_description",
    ):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "report, shuffles", [(amber_findings, 12), (entity_risk_evolution, 14)]
)
def test_gold_plans_stay_within_shuffle_limit(
    spark, worked_folder, configure, report, shuffles
):
    configure(LARGE_TABLE_CONF)
    assert (
        get_query_plan(
            report(Register.from_bronze(spark, worked_folder)), "simple"
        ).count("Exchange")
        <= shuffles
    )


def test_latest_values_shuffle_descriptions_only_for_conflicting_versions(
    spark, awkward_folder
):
    findings_df = Register.from_bronze(spark, awkward_folder).findings
    columns = ("audit_id", "closed_date")
    latest_df = get_latest_values(findings_df, *columns)
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        get_latest_versions(findings_df), "finding_id", *columns
    )
    assert "getbit" in get_query_plan(latest_df)


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 50), "id"
    )
    assert (
        filtered_df.where("id % 50 = 0").count() == 2000 and filtered_df.count() < 6000
    )


def test_early_links_avoid_cartesian_product_for_hot_finding(spark):
    df = spark.range(400_000).selectExpr(
        "id % 2 = 0 AS is_finding",
        "'FN1' AS finding_id",
        "string(id) AS finding_severity",
        "IF(id = 0, DATE '2020-01-01', DATE '2024-01-10') AS opened_date",
        "string(id) AS finding_risk_id",
        "'R1' AS risk_id",
        "9D AS risk_score",
        "IF(id = 1, DATE '2020-01-31', DATE '2024-01-09') AS assessment_date",
        "true AS is_new",
        "150L AS copies",
    )
    assert collect_sorted_rows(
        find_early_links(df).groupBy("finding_risk_id").count()
    ) == [("1", 150 * 150)]


def test_risk_report_scans_bronze_findings_once(spark, worked_folder):
    report_df = entity_risk_evolution(Register.from_bronze(spark, worked_folder))
    report_df.collect()
    final_plan = get_query_plan(report_df, "simple").partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan parquet \[finding_id#\d+,audit_id", final_plan)) == 1
    )


def test_dashboard_filters_are_pushed_down_to_report_scan(spark, worked_folder):
    dashboard_df = plans.risk_dashboard(
        spark, worked_folder, business_units=["Risk"], regions=()
    )
    assert "EqualTo(business_unit,Risk)" in get_query_plan(dashboard_df)


def test_top_n_applies_partial_limit_before_shuffle(spark, worked_folder):
    assert "row_number(), 10, Partial" in get_query_plan(
        analytics.top_overdue_owners(spark, worked_folder)
    )


def test_duplicates_in_all_join_inputs_do_not_cause_row_explosion(spark, tmp_path):
    tables, num_copies = worked_example(), 2000
    for rows in tables.values():
        rows += [rows[0]] * (num_copies - 1)
    register = Register.from_bronze(spark, write_register(tmp_path, tables))

    link_counts = collect_sorted_rows(
        amber_findings(register), "finding_id", "linked_risk_count"
    )
    assert link_counts == [("FN1", num_copies**4 * (num_copies + 1)), ("FN2", 0)]
    entity_row = entity_risk_evolution(register).where("entity_id = 'E1'").first()
    assert entity_row.risk_score_avg_current == pytest.approx(
        (7 * num_copies**3 + 8 * num_copies**2 + 9)
        / (num_copies**3 + num_copies**2 + 1),
        rel=1e-14,
    )


def test_risk_report_scans_silver_findings_once(spark, worked_folder, tmp_path):
    register = Register.from_bronze(spark, worked_folder)
    silver_path = str(tmp_path / "findings")
    register.findings.write.parquet(silver_path)
    report_df = entity_risk_evolution(
        register.replacing(findings=spark.read.parquet(silver_path))
    )
    report_df.collect()
    final_plan = get_query_plan(report_df, "simple").partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan parquet \[finding_id#\d+,audit_id", final_plan)) == 1
    )


def test_only_amber_or_open_findings_are_joined_to_entities(
    spark, worked_folder, monkeypatch
):
    joined_ids = []
    original_with_entities = risk_report.with_entities

    def spy_with_entities(df, audits):
        joined_ids.extend(
            collect_sorted_rows(df.where("finding_id IS NOT NULL"), "finding_id")
        )
        return original_with_entities(df, audits)

    monkeypatch.setattr(risk_report, "with_entities", spy_with_entities)
    entity_risk_evolution(Register.from_bronze(spark, worked_folder))
    assert joined_ids == [("FN1",), ("FN2",), ("FN6",)]
