"""Tests for row-level lineage from the reports back to bronze, using synthetic registers."""

from __future__ import annotations

from auditlake.cli import main
from auditlake.plans import bronze
from auditlake.plans.amber_report import AMBER_REPORT
from auditlake.plans.risk_report import RISK_REPORT
from auditlake.sources.lineage import number_parquet_rows
from tests.registers import make_records, collect_sorted_rows, write_register


def test_lineage_lists_each_bronze_row_once_per_report_key(spark, tmp_path):
    findings = [
        ("F1", "A1", "Amber", "2024-01-01"),
        ("F1", "A2", " a ", "2024-01-01"),
        ("F1", "A1", "Green", "2024-01-01"),
        ("F1", "orphan", "Amber", "2024-01-01"),
        ("F2", "A1", "Amber", "unreadable"),
    ]
    audits = [
        ("A1", "E1", "U1"),
        ("A2", "E1", "U1"),
        ("orphan", "E9", "U2"),
        (None, "E1", "U2"),
    ]
    tables = {
        "auditable_entities": make_records(
            "entity_id", [("E1",), ("E1",), ("E2",), (None,)]
        ),
        "auditors": make_records("auditor_id", [("U1",), ("U2",)]),
        "audits": make_records("audit_id entity_id lead_auditor_id", audits),
        "findings": make_records(
            "finding_id audit_id finding_rag_status opened_date", findings
        ),
        "audit_risks": make_records(
            "audit_risk_id audit_id", [("AR1", "A2"), ("AR2", None)]
        ),
        "finding_risks": make_records(
            "finding_risk_id finding_id", [(None, "F1"), ("FR2", "F2")]
        ),
    }
    raw_dir = write_register(tmp_path / "raw", tables)
    bronze_args = ["--bronze", str(tmp_path / "bronze")]
    main(
        [
            "ingest",
            "--raw",
            raw_dir,
            *bronze_args,
            "--format",
            "parquet",
            "--batch-id",
            "monday",
        ]
    )
    main(
        [
            "trace",
            *bronze_args,
            "--warehouse",
            str(tmp_path / "tables"),
            "--database",
            "evidence",
        ]
    )
    lineage_df = spark.table("evidence.report_lineage")

    def get_source_rows(report_key):
        return collect_sorted_rows(
            lineage_df.where(lineage_df.report_key == report_key),
            "_source_file",
            "_source_row_num",
            "source_key",
        )

    shared_rows = [
        ("auditable_entities", 1, "E1"),
        ("auditable_entities", 2, "E1"),
        ("audits", 1, "A1"),
        ("audits", 2, "A2"),
        ("findings", 1, "F1"),
        ("findings", 2, "F1"),
        ("finding_risks", 1, None),
    ]
    assert collect_sorted_rows(
        lineage_df.select("report", "report_key", "_batch_id").distinct()
    ) == [
        (AMBER_REPORT, "F1", "monday"),
        (RISK_REPORT, "E1", "monday"),
        (RISK_REPORT, "E2", "monday"),
    ]
    assert get_source_rows("F1") == sorted([*shared_rows, ("auditors", 1, "U1")])
    assert get_source_rows("E1") == sorted(
        [
            *shared_rows,
            ("audits", 4, None),
            ("audit_risks", 1, "AR1"),
            ("findings", 3, "F1"),
        ]
    )
    assert get_source_rows("E2") == [("auditable_entities", 3, "E2")]


def test_parquet_rows_are_numbered_in_file_order_regardless_of_partitioning(
    spark, tmp_path, configure
):
    path = str(tmp_path / "extract")
    spark.range(1, 30_001, numPartitions=3).write.option(
        "parquet.block.size", 4096
    ).parquet(path)
    configure({"spark.sql.files.maxPartitionBytes": "8192"})
    numbered_df = number_parquet_rows(spark.read.parquet(path))
    assert (
        numbered_df.where("id = _source_row_num").count()
        == numbered_df.count()
        == 30_000
    )
