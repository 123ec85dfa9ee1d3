"""Tests that updates are upserted correctly and that incremental report refreshes match full rebuilds."""

from __future__ import annotations

from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from auditlake.changes.reports import AmberReport, FindingCounts, RiskReport
from auditlake.changes.store import FindingsStore
from auditlake.plans.amber_report import amber_findings
from auditlake.plans.register import Register
from auditlake.plans.risk_report import (
    entity_findings,
    entity_risk_evolution,
    finding_counts,
)
from auditlake.plans.silver import silver_findings
from auditlake.sources.folders import read_source, read_updates
from auditlake.sources.schemas import FINDING_COLUMNS
from tests.registers import (
    generate_dirty_register,
    collect_sorted_rows,
    update,
    worked_example,
    write_register,
)

QUARTER_END = date(2025, 3, 31)


@pytest.fixture(scope="module")
def merged_findings():
    """Return the dirty register's findings with its updates applied in order."""
    tables = generate_dirty_register()
    sorted_updates = sorted(
        tables["finding_updates"], key=lambda row: (row["changed_at"], row["update_id"])
    )
    latest_by_id = {
        row["finding_id"]: row
        for row in sorted_updates
        if row["finding_id"] is not None
    }
    return [
        row for row in tables["findings"] if row["finding_id"] not in latest_by_id
    ] + [*latest_by_id.values()]


@pytest.fixture(scope="module")
def store(spark, awkward_folder, tmp_path_factory):
    """Build a store by merging three update batches out of order, then replaying one of them."""
    store = FindingsStore(spark, str(tmp_path_factory.mktemp("store")))
    store.start_from(read_source(spark, awkward_folder, "findings"))
    for batch_id in (2, 0, 1, 0):
        store.merge(
            read_updates(spark, awkward_folder).where(f"update_id % 3 = {batch_id}")
        )
    return store


def test_merge_keeps_latest_update_per_finding(store, merged_findings):
    columns = [*FINDING_COLUMNS, "update_id", "changed_at"]
    expected = [tuple(row.get(name) for name in columns) for row in merged_findings]
    assert Counter(collect_sorted_rows(store.read())) == Counter(expected)


def test_merge_is_idempotent(store):
    assert store.touched_keys(3, 4).isEmpty()


def nonzero_counts(register):
    return finding_counts(entity_findings(register.findings, register.audits))


@pytest.mark.parametrize(
    ("kind", "build", "compared"),
    [
        (AmberReport, amber_findings, "true"),
        (RiskReport, entity_risk_evolution, "true"),
        (FindingCounts, nonzero_counts, "findings_count != 0"),
    ],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, store, merged_findings, kind, build, compared
):
    register_dir = write_register(
        tmp_path / "merged", generate_dirty_register() | {"findings": merged_findings}
    )
    register = Register.from_bronze(spark, register_dir, QUARTER_END)
    # Each refresh uses a new report instance. The first refresh to the latest version catches up on three merges.
    for version in (0, 1, None, None):
        report = kind(spark, str(tmp_path / "report"), store, register)
        report.refresh(version)
    assert collect_sorted_rows(report.read().where(compared)) == collect_sorted_rows(
        build(register)
    )


def test_reassigning_finding_moves_its_assessments_to_new_entity(spark, tmp_path):
    tables = worked_example() | {"audit_risks": []}
    tables["finding_updates"] = [
        update(1, 1, **tables["findings"][0] | {"audit_id": "AU3"})
    ]
    register_dir = write_register(tmp_path / "register", tables)
    store = FindingsStore(spark, str(tmp_path / "store"))
    store.start_from(read_source(spark, register_dir, "findings"))
    report = RiskReport(
        spark,
        str(tmp_path / "report"),
        store,
        Register.from_bronze(spark, register_dir),
    )
    report.refresh()
    store.merge(read_updates(spark, register_dir))
    report.refresh()

    columns = (
        "entity_id",
        "risk_score_avg_current",
        "total_risks",
        "open_findings_count",
    )
    assert collect_sorted_rows(report.table.old_rows(0, 1), *columns) == [
        ("E1", 7.0, 2, 1),
        ("E2", None, None, 0),
    ]
    assert collect_sorted_rows(report.table.new_rows(0, 1), *columns) == [
        ("E1", None, None, 0),
        ("E2", 7.0, 2, 1),
    ]


def test_refresh_recovers_from_partial_failure(
    spark, tmp_path, store, awkward_folder, monkeypatch
):
    register = Register.from_bronze(spark, awkward_folder, QUARTER_END)
    report = RiskReport(spark, str(tmp_path), store, register)
    report.refresh(0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(report.table, "replace", Mock(side_effect=OSError))
        report.refresh(1)
    report.refresh(2)

    findings_df = silver_findings(store.read(2), QUARTER_END, carry=())
    assert collect_sorted_rows(report.read()) == collect_sorted_rows(
        entity_risk_evolution(register.replacing(findings=findings_df))
    )
