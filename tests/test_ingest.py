"""Tests for ingesting extracts into bronze and recovering from failed loads."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from auditlake.cli import main
from auditlake.plans import bronze, build
from auditlake.sources.folders import table_path
from auditlake.sources.lineage import LINEAGE_COLUMNS, Batch
from auditlake.sources.schemas import SOURCE_COLUMNS, SOURCES
from auditlake.sources.warehouse import Warehouse
from tests.registers import (
    AS_OF,
    generate_dirty_register,
    collect_sorted_rows,
    worked_example,
    write_extract,
    write_extracts,
)

MONDAY_BATCH = Batch("monday", "2024-12-30T02:00:00")
TUESDAY_BATCH = Batch("tuesday", "2024-12-31T02:00:00")


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_ingest_preserves_rows_and_adds_lineage_columns(spark, tmp_path):
    tables = generate_dirty_register()
    bronze_dir = str(tmp_path / "bronze")
    log_df = bronze.ingest(
        spark, write_extracts(tmp_path / "raw", tables), bronze_dir, MONDAY_BATCH
    )

    assert collect_sorted_rows(log_df) == [
        ("monday", MONDAY_BATCH.load_timestamp, source, len(tables[source]), "SUCCESS")
        for source in sorted(SOURCES)
    ]
    for source in SOURCES:
        bronze_df = spark.read.parquet(table_path(bronze_dir, source)).orderBy(
            "_source_row_num"
        )
        assert bronze_df.columns == [*SOURCE_COLUMNS[source], *LINEAGE_COLUMNS]
        assert [tuple(row) for row in bronze_df.collect()] == [
            (*row.values(), source, MONDAY_BATCH.load_timestamp, "monday", row_num)
            for row_num, row in enumerate(tables[source], start=1)
        ]


def test_reload_overwrites_bronze_and_appends_to_log(spark, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    bronze.ingest(spark, write_extracts(tmp_path / "raw", {}), bronze_dir, MONDAY_BATCH)
    bronze.ingest(
        spark,
        write_extracts(tmp_path / "raw", worked_example()),
        bronze_dir,
        TUESDAY_BATCH,
    )

    log_df = bronze.reconcile_log(spark, bronze_dir)
    assert log_df.count() == 12
    assert collect_sorted_rows(
        log_df.where("source = 'auditors'").drop("source", "load_timestamp", "status")
    ) == [
        ("monday", 0, 0, 0, 0, 0, 0),
        ("tuesday", 1, 1, 2, len("U1First Auditor"), 1, 1),
    ]


def test_missing_extract_or_column_fails_before_any_write(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    bronze_dir = tmp_path / "bronze"
    for source in SOURCES[:-1]:
        write_extract(raw_dir / f"{source}.csv", SOURCE_COLUMNS[source], [])
    with pytest.raises(FileNotFoundError, match="finding_risks"):
        bronze.ingest(spark, str(raw_dir), str(bronze_dir))

    write_extract(
        raw_dir / "finding_risks.csv", SOURCE_COLUMNS["finding_risks"][1:], []
    )
    with pytest.raises(ValueError, match="finding_risk_id"):
        bronze.ingest(spark, str(raw_dir), str(bronze_dir))
    assert not bronze_dir.exists()


def test_failed_load_is_not_logged_and_resumes_on_retry(spark, tmp_path):
    raw_dir = write_extracts(tmp_path / "raw", worked_example())
    bronze_dir = str(tmp_path / "bronze")
    bronze.ingest(spark, raw_dir, bronze_dir, MONDAY_BATCH)
    with open(f"{raw_dir}/findings.csv", "a") as extract:
        # Append a synthetic truncated record to make the load fail.
        extract.write("FN8,AU1\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        bronze.ingest(spark, raw_dir, bronze_dir, TUESDAY_BATCH)
    failed_batch_df = bronze.reconcile_log(spark, bronze_dir).where(
        "batch_id = 'tuesday'"
    )
    assert collect_sorted_rows(failed_batch_df, "status") == [(None,)] * 5
    assert collect_sorted_rows(
        spark.read.parquet(table_path(bronze_dir, "findings"))
        .select("_batch_id")
        .distinct()
    ) == [("monday",)]
    with pytest.raises(bronze.UnfinishedLoadError):
        build.build_silver(bronze_dir, Warehouse.temporary(spark), AS_OF)
    with pytest.raises(SystemExit, match="Finish loading batch tuesday"):
        main(
            [
                "build",
                "--bronze",
                bronze_dir,
                "--warehouse",
                str(tmp_path / "tables"),
                "--database",
                "refused",
            ]
        )

    mtimes_before_retry = get_part_file_mtimes(table_path(bronze_dir, "audits"))
    write_extracts(tmp_path / "raw", worked_example())
    bronze.ingest(spark, raw_dir, bronze_dir, TUESDAY_BATCH)
    assert get_part_file_mtimes(table_path(bronze_dir, "audits")) == mtimes_before_retry
    current_loads_df = bronze.reconcile_log(spark, bronze_dir).where("bronze_rows > 0")
    assert (
        collect_sorted_rows(current_loads_df, "batch_id", "status")
        == [("tuesday", "SUCCESS")] * 6
    )

    mtimes_after_retry = get_part_file_mtimes(bronze_dir)
    assert bronze.ingest(spark, raw_dir, bronze_dir, TUESDAY_BATCH).count() == 6
    assert get_part_file_mtimes(bronze_dir) == mtimes_after_retry


def test_unclosed_quote_fails_before_any_write(spark, tmp_path):
    raw_dir = write_extracts(tmp_path / "raw", worked_example())
    with open(f"{raw_dir}/auditors.csv", "a") as extract:
        # Append synthetic records with an unclosed quote to make the load fail.
        extract.write('U2,,,,,"Active\n' + "U3,,,,,Active\n" * 999)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="auditors.csv has an unclosed quote"
    ):
        bronze.ingest(spark, raw_dir, str(tmp_path / "bronze"))
    assert not (tmp_path / "bronze").exists()
