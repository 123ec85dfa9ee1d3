"""Tests that driver and per-task memory usage stays bounded. All data is synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from auditlake.analytics import queries as analytics
from auditlake.learning import queries as learning
from auditlake.operators import grouping
from auditlake.operators.graphs import bipartite_page_rank
from auditlake.plans import queries as plans
from auditlake.plans import steps
from auditlake.plans.amber_report import amber_findings
from auditlake.plans.register import Register
from auditlake.plans.risk_report import entity_risk_evolution
from auditlake.sources.files import estimate_input_bytes, estimate_input_rows
from tests.registers import worked_example, write_register
from tests.test_scale import LARGE_TABLE_CONF, get_query_plan


def get_broadcast_columns(df):
    df.collect()
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return set(re.findall(r"(?:_right_)?(\w+)#", " ".join(broadcast_inputs)))


def test_suggestions_broadcast_rankings_but_not_per_entity_data(spark, awkward_folder):
    columns = get_broadcast_columns(
        learning.unassessed_risk_suggestions(spark, awkward_folder)
    )
    assert "place" in columns and "entity_id" not in columns


def test_high_cardinality_group_by_scales_partitions_with_input_size(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "100% of rows"
    spark.range(30_000, numPartitions=3).selectExpr("id div 2 AS key").write.parquet(
        str(folder)
    )
    df = spark.read.parquet(str(folder))
    total_bytes = sum(file.stat().st_size for file in folder.glob("part-*"))
    assert (estimate_input_bytes(df), estimate_input_bytes(spark.range(9))) == (
        total_bytes,
        0,
    )
    num_partitions = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(grouping, "BYTES_PER_TASK", total_bytes // num_partitions + 1)
    counts_df = grouping.group_by_high_cardinality(df, "key").count()
    assert (
        counts_df.rdd.getNumPartitions() == num_partitions
        and counts_df.where("count = 2").count() == 15_000
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.dashboard_filter_options,
        plans.dashboard_kpi_cube,
        plans.dashboard_kpis,
        plans.dashboard_risk_ranking,
        steps.selected_entities,
        steps.selection_ranking,
        plans.risk_dashboard,
        analytics.entity_peer_outliers,
        analytics.top_deteriorating_entities,
        steps.entity_trends,
        steps.period_averages,
        steps.score_changes,
        analytics.risk_trend_backfill,
        steps.entity_metrics,
    ],
)
def test_assessments_are_repartitioned_before_period_aggregation(
    spark, worked_folder, monkeypatch, query
):
    query_plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        query_plans.append(get_query_plan(writer._df, "simple"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    query_plans.append(get_query_plan(query(spark, worked_folder), "simple"))
    aggregate_inputs = re.findall(
        r"partial_sum\(CASE WHEN .*assessment_date.*\n(.*)", "".join(query_plans)
    )
    assert aggregate_inputs and all(
        "REPARTITION_BY_NUM" in plan_node for plan_node in aggregate_inputs
    )


def test_page_rank_broadcasts_only_the_smaller_side(spark):
    edges_df = spark.range(20_000).selectExpr(
        "id % 3 AS risk", "id AS entity", "1L AS weight"
    )
    for iterations, expected_columns in [(1, set()), (2, {"risk"})]:
        ranks_df = bipartite_page_rank(edges_df, ("risk", "entity"), iterations, 0.85)
        assert (
            get_broadcast_columns(ranks_df) & set(edges_df.columns) == expected_columns
        )


def test_reports_do_not_sort_findings_or_shuffle_status_column(
    spark, worked_folder, configure
):
    configure(LARGE_TABLE_CONF)
    register = Register.from_bronze(spark, worked_folder)
    assert not re.search(
        r"\) Sort\nInput .*finding_title", get_query_plan(amber_findings(register))
    )
    assert not re.search(
        r"\) Exchange\nInput .*finding_status",
        get_query_plan(entity_risk_evolution(register)),
    )


def test_row_estimate_counts_only_parquet_files(spark, tmp_path):
    parquet_path = str(tmp_path / "100% of rows")
    csv_path = str(tmp_path / "text")
    spark.range(30_000, numPartitions=6).write.parquet(parquet_path)
    spark.range(9).write.csv(csv_path)
    df = spark.read.parquet(parquet_path)
    assert (estimate_input_rows(df), estimate_input_rows(df, sampled_files=2)) == (
        30_000,
        30_000,
    )
    assert (
        estimate_input_rows(spark.read.csv(csv_path)),
        estimate_input_rows(spark.range(9)),
    ) == (0, 0)


@pytest.fixture(scope="module")
def dense_register(spark, tmp_path_factory):
    """Write a register whose three fact tables have millions of rows in tiny files.

    Return its folder and the minimum number of partitions each of those tables needs.
    """
    folder = tmp_path_factory.mktemp("dense")
    num_partitions = spark.sparkContext.defaultParallelism + 9
    write_register(folder, worked_example())
    for table_name in ("findings", "audit_risks", "finding_risks"):
        row_group = pq.read_table(folder / f"{table_name}.parquet").take([0] * 2**18)
        with pq.ParquetWriter(
            folder / f"{table_name}.parquet", row_group.schema
        ) as writer:
            for _ in range(num_partitions):
                writer.write_table(row_group)
    return str(folder), num_partitions


class Planned(Exception):
    """Raised to abort a write before it runs, with the query plan as the message."""


@pytest.mark.parametrize(
    "query",
    [
        plans.dashboard_kpi_cube,
        plans.dashboard_kpis,
        plans.dashboard_risk_ranking,
        steps.selected_entities,
        steps.selection_ranking,
        plans.risk_dashboard,
        analytics.entity_peer_outliers,
        analytics.top_deteriorating_entities,
        steps.entity_trends,
        steps.score_changes,
        steps.entity_metrics,
    ],
)
def test_finding_and_assessment_shuffle_partitions_scale_with_row_count(
    spark, dense_register, tmp_path, monkeypatch, query
):
    def abort_write(writer, *args, **kwargs):
        raise Planned(get_query_plan(writer._df, "simple"))

    folder, min_partitions = dense_register
    monkeypatch.setattr(DataFrameWriter, "parquet", abort_write)
    with pytest.raises(Planned) as exc_info:
        query(spark, folder).write.parquet(str(tmp_path / "rows"))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*(?:finding|risk)_id#.*, (\d+)\), [A-Z]",
        str(exc_info.value),
    )
    assert (
        len(partition_counts) >= 5 and min(map(int, partition_counts)) >= min_partitions
    )
