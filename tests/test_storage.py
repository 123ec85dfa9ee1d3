"""Tests for warehouse tables, Parquet writes and scratch folders."""

from __future__ import annotations

import os
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from auditlake.analytics import trends
from auditlake.plans import build
from auditlake.plans.register import MixedDatesError, Register
from auditlake.plans.risk_report import RISK_REPORT
from auditlake.sources.files import exists, write_parquet
from auditlake.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from auditlake.sources.warehouse import Warehouse
from tests.registers import AS_OF, make_df, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, value int", rows)


def test_table_is_fully_overwritten_and_readable_from_new_database(
    spark, tmp_path, pairs
):
    warehouse = Warehouse(spark, str(tmp_path), "first_session")
    warehouse.materialize_table(pairs(("a", 1), ("b", 2)), "pairs")
    warehouse.materialize_table(pairs(("c", 3)), "pairs")
    assert collect_sorted_rows(spark.table("first_session.pairs")) == [("c", 3)]

    reopened_warehouse = Warehouse(spark, str(tmp_path), "second_session")
    assert collect_sorted_rows(reopened_warehouse.scan_table("pairs")) == [("c", 3)]
    with pytest.raises(FileNotFoundError):
        reopened_warehouse.scan_table("absent")


def test_failed_rebuild_leaves_published_table_readable(spark, tmp_path, pairs):
    warehouse = Warehouse(spark, str(tmp_path), "rebuilt")
    warehouse.materialize_table(pairs(("a", 1)), "pairs")
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.materialize_table(
            spark.range(8).coalesce(1).selectExpr("1 / id AS ratio"), "pairs"
        )
    assert (
        collect_sorted_rows(spark.table("rebuilt.pairs"))
        == collect_sorted_rows(warehouse.scan_table("pairs"))
        == [("a", 1)]
    )
    assert collect_sorted_rows(
        warehouse.materialize_table(spark.range(1), "pairs")
    ) == [(0,)]


def test_warehouses_with_different_roots_cannot_read_or_overwrite_each_others_tables(
    spark, tmp_path, pairs
):
    warehouse, other_warehouse = (
        Warehouse(spark, str(tmp_path / root), "shared_name")
        for root in ("one", "other")
    )
    warehouse.materialize_table(pairs(("a", 1)), "pairs")
    with pytest.raises(FileExistsError, match="another database"):
        other_warehouse.materialize_table(pairs(("b", 2)), "pairs")
    Warehouse(spark, other_warehouse.root, "own_name").materialize_table(
        pairs(("b", 2)), "pairs"
    )
    with pytest.raises(FileExistsError, match="another database"):
        other_warehouse.scan_table("pairs")
    assert collect_sorted_rows(warehouse.scan_table("pairs")) == [("a", 1)]


def test_gold_only_build_uses_silver_as_of_date(spark, worked_folder):
    warehouse = Warehouse.temporary(spark)
    build.build_silver(worked_folder, warehouse, AS_OF)
    with pytest.raises(MixedDatesError):
        build.build_gold(warehouse, date(2025, 6, 30))
    report_df = build.build_gold(warehouse, reports=[RISK_REPORT])[RISK_REPORT]
    assert set(collect_sorted_rows(report_df, "reporting_date")) == {(AS_OF,)}


def test_relative_warehouse_path_resolves_against_working_directory(
    spark, tmp_path, pairs
):
    Warehouse(spark, os.path.relpath(tmp_path), "relative").materialize_table(
        pairs(("a", 1)), "pairs"
    )
    assert (tmp_path / "pairs").is_dir()


def test_trend_history_rerun_overwrites_only_the_given_date(spark, worked_folder):
    register = Register.from_bronze(spark, worked_folder)
    warehouse = Warehouse.temporary(spark)
    month_ends = trends.get_month_ends(date(2025, 1, 15), 3)
    assert month_ends == [date(2024, 10, 31), date(2024, 11, 30), AS_OF]

    def build_and_store_history(entities_df, reporting_dates):
        history_df = trends.build_trend_history(
            entities_df, register.assessments, reporting_dates, month_ends[0]
        )
        return collect_sorted_rows(trends.store_trend_history(history_df, warehouse))

    rows_before = build_and_store_history(register.entities, month_ends)
    rows_after = build_and_store_history(
        register.entities.where("entity_id = 'E1'"), [AS_OF]
    )
    assert rows_after == [
        row for row in rows_before if row[0] == "E1" or row[1] != AS_OF
    ]


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope(spark):
        scoped_folder = create_scratch_folder(spark, "test")
        assert scoped_folder.startswith(get_checkpoint_dir(spark)) and exists(
            spark, scoped_folder
        )
    assert exists(spark, unscoped_folder) and not exists(spark, scoped_folder)


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_folder_with_non_table_files_is_not_overwritten(spark, tmp_path, pairs):
    notes_file = tmp_path / "pairs" / "notes.txt"
    notes_file.parent.mkdir()
    notes_file.write_text("not a table")
    with pytest.raises(FileExistsError):
        write_parquet(pairs(("a", 1)), str(notes_file.parent))
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path), "occupied").materialize_table(
            pairs(("a", 1)), "pairs"
        )
    assert notes_file.exists()


def test_write_parquet_uses_zstd_compression(spark, tmp_path):
    write_parquet(spark.range(10, numPartitions=1), str(tmp_path / "table"))
    (part_file,) = (tmp_path / "table").glob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"
