"""End-to-end tests for the CLI."""

from __future__ import annotations

import pytest

from auditlake.cli import main, get_named_queries
from tests.registers import (
    AS_OF,
    collect_sorted_rows,
    update,
    worked_example,
    write_extracts,
    write_table,
)


def test_cli_runs_full_pipeline(spark, tmp_path, capsys):
    raw_dir = write_extracts(tmp_path / "raw", worked_example())
    bronze_args = ["--bronze", str(tmp_path / "bronze"), "--as-of", AS_OF.isoformat()]
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "the warehouse"),
        "--database",
        "command_line",
    ]

    main(["refresh", "--raw", raw_dir, *bronze_args, *warehouse_args])
    # Simulate a later session by using a database where the silver tables are not yet registered.
    warehouse_args[-1] = "next_session"
    main(["build", "--layer", "gold", *bronze_args, *warehouse_args])
    report_df = spark.table("next_session.gold_entity_risk_evolution")
    assert collect_sorted_rows(report_df, "entity_id", "risk_trend_direction") == [
        ("E1", "Deteriorating"),
        ("E2", "Stable"),
        ("E3", "Stable"),
        ("E4", "Improving"),
    ]

    capsys.readouterr()
    main(["dashboard", "--region", "APAC", *warehouse_args])
    output = capsys.readouterr().out
    assert "|E2 " in output and "|E1 " not in output
    main(["dashboard", "--no-region", *warehouse_args])
    assert "|E2 " not in capsys.readouterr().out

    main(["query", "finding_ages", *bronze_args, "--output", str(tmp_path / "ages")])
    assert ("FN1", 30) in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "ages")), "finding_id", "days_open"
    )


def test_cli_lists_queries_and_rejects_unknown_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--bronze", "anywhere"])
