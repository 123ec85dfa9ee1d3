"""Tests for handling write failures during a warehouse rebuild."""

from __future__ import annotations

from datetime import date

import pytest

from auditlake.cli import main
from auditlake.plans import build
from auditlake.plans.amber_report import AMBER_REPORT
from auditlake.plans.risk_report import RISK_REPORT
from auditlake.sources.warehouse import Warehouse
from tests.registers import AS_OF, collect_sorted_rows

LATER_DATE = date(2025, 3, 31)


def test_table_failure_skips_only_downstream_reports(
    spark, tmp_path, worked_folder, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), "failing_rebuild")
    assert set(build.rebuild(worked_folder, warehouse, AS_OF).values()) == {
        build.BuildResult("built")
    }
    snapshot = {
        name: collect_sorted_rows(warehouse.scan_table(name))
        for name in ("silver_auditors", AMBER_REPORT)
    }

    def failing_silver_table(source, *args, original_silver_table=build.silver_table):
        df = original_silver_table(source, *args)
        return (
            df.where("assert_true(auditor_id IS NULL, 'made-up fault') IS NULL")
            if source == "auditors"
            else df
        )

    command = [
        "build",
        "--bronze",
        worked_folder,
        "--warehouse",
        str(tmp_path),
        "--database",
        warehouse.database,
    ]
    with monkeypatch.context() as patch, pytest.raises(SystemExit) as exc_info:
        patch.setattr(build, "silver_table", failing_silver_table)
        main([*command, "--as-of", LATER_DATE.isoformat()])
    failure_message, skip_message = str(exc_info.value).splitlines()
    assert (
        failure_message.startswith("silver_auditors failed")
        and "made-up fault" in failure_message
    )
    assert skip_message == "gold_amber_findings skipped: It reads silver_auditors."
    assert {
        name: collect_sorted_rows(warehouse.scan_table(name)) for name in snapshot
    } == snapshot
    assert (warehouse.built_for(AMBER_REPORT), warehouse.built_for(RISK_REPORT)) == (
        AS_OF,
        LATER_DATE,
    )

    main([*command, "--as-of", LATER_DATE.isoformat(), "--layer", "silver"])
    assert list(build.rebuild(worked_folder, warehouse, layers=["gold"])) == [
        AMBER_REPORT,
        RISK_REPORT,
    ]
    assert {warehouse.built_for(name) for name in build.TABLES} == {LATER_DATE}
    metrics_df = build.compute_control_metrics(warehouse).where(
        "reporting_date IS NOT NULL"
    )
    assert collect_sorted_rows(
        metrics_df, "table_name", "row_count", "days_open_sum", "reporting_date"
    ) == [(RISK_REPORT, 4, None, LATER_DATE)]
