"""Tests for the streaming jobs, covering late data, duplicates and crash recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from auditlake.changes.reports import FindingCounts
from auditlake.changes.store import FindingsStore
from auditlake.plans import bronze, queries
from auditlake.plans.register import Register
from auditlake.plans.silver import silver_findings
from auditlake.sources.folders import read_source
from auditlake.sources.schemas import SOURCE_COLUMNS, SOURCES
from auditlake.streaming.risks import EarlyHighRiskLinks, WeeklyRiskScores
from auditlake.streaming.updates import AmberAlerts, RagEscalations, UpdateStream
from tests.registers import (
    make_records,
    collect_sorted_rows,
    update,
    write_table,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def run(spark, tmp_path, inbox):
    """Return a helper that writes input tables, runs a job and replays its last micro-batch.

    Deleting the last checkpoint commit before restarting simulates a crash just before that commit.
    """

    def run_with_restart(job_class, *job_args, **tables):
        for table_name, rows in tables.items():
            write_table(inbox / table_name / f"{uuid4()}.parquet", table_name, rows)
        job_folder = tmp_path / "job"
        job_class(spark, str(inbox), str(job_folder), *job_args).catch_up()
        last_commit = max(Path(job_folder, "checkpoint", "commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        restarted_job = job_class(spark, str(inbox), str(job_folder), *job_args)
        restarted_job.catch_up()
        return restarted_job

    return run_with_restart


def test_overdue_amber_update_alerts_exactly_once(spark, run, worked_folder):
    register = Register.from_bronze(spark, worked_folder)
    overdue_fields = {
        "finding_id": "FN1",
        "audit_id": "AU1",
        "finding_rag_status": "a",
        "opened_date": "2024-12-01",
        "due_date": "2025-01-10",
    }
    first_batch = [
        update(1, 10, **overdue_fields),
        update(2, 12, **overdue_fields),
        update(2, 12, **overdue_fields),
    ]
    second_batch = [
        update(2, 12, **overdue_fields),
        update(3, 11, **overdue_fields | {"audit_id": "AU3"}),
        update(4, 20, **overdue_fields | {"audit_id": "AU9"}),
        update(5, 20, **overdue_fields | {"finding_status": "closed"}),
        update(6, 20, **overdue_fields | {"opened_date": "n/a"}),
    ]
    run(AmberAlerts, register, finding_updates=first_batch)
    alerts_df = run(AmberAlerts, register, finding_updates=second_batch).alerts.read()
    assert collect_sorted_rows(alerts_df, "update_id", "entity_id", "days_overdue") == [
        (2, "E1", 2),
        (3, "E2", 1),
    ]


def test_late_update_revises_or_retracts_escalation(run):
    def process_rag_updates(*rag_updates):
        updates = [
            update(update_id, day, finding_id=finding_id, finding_rag_status=rag_status)
            for update_id, finding_id, day, rag_status in rag_updates
        ]
        escalations_df = run(RagEscalations, finding_updates=updates).escalations.read()
        return collect_sorted_rows(escalations_df, "update_id", "from_rag", "to_rag")

    on_time_updates = [
        (1, "A", 1, "G"),
        (2, "A", 9, "R"),
        (3, "B", 1, "G"),
        (4, "B", 9, "A"),
    ]
    assert process_rag_updates(*on_time_updates) == [
        (2, "Green", "Red"),
        (4, "Green", "Amber"),
    ]
    late_updates = [
        (5, "A", 5, "A"),
        (6, "B", 5, "R"),
        (7, "B", 3, "purple"),
        on_time_updates[1],
    ]
    expected = [(2, "Amber", "Red"), (5, "Green", "Amber"), (6, "Green", "Red")]
    assert process_rag_updates(*late_updates) == expected


def test_counts_decrease_when_finding_is_reassigned_or_becomes_invalid(
    spark, run, tmp_path, worked_folder
):
    store = FindingsStore(spark, str(tmp_path / "store"))
    store.start_from(read_source(spark, worked_folder, "findings"))
    register = Register.from_bronze(spark, worked_folder)
    counts = FindingCounts(spark, str(tmp_path / "counts"), store, register)
    counts.refresh()
    assert collect_sorted_rows(counts.read()) == [
        ("E1", 2, 2, 1),
        ("E2", 2, 0, 0),
        ("E4", 0, 0, 0),
    ]

    finding_fields = {
        "finding_id": "FN1",
        "finding_status": "Open",
        "opened_date": "2024-12-01",
    }
    run(
        UpdateStream,
        store,
        [counts],
        finding_updates=[update(1, 9, audit_id="AU4", **finding_fields)],
    )
    stale_and_invalid_updates = [
        update(2, 5, audit_id="AU3", **finding_fields),
        update(3, 5, finding_id="FN2"),
    ]
    run(UpdateStream, store, [counts], finding_updates=stale_and_invalid_updates)
    assert collect_sorted_rows(counts.read()) == [
        ("E1", 0, 0, 0),
        ("E2", 2, 0, 0),
        ("E4", 1, 0, 1),
    ]


def test_assessment_arriving_months_late_updates_its_weekly_aggregate(run):
    def make_risks(*rows):
        return make_records("assessment_date risk_category risk_score", rows)

    on_time_risks = make_risks(
        ("2024-01-07", None, "4"), ("2024-12-30", "Credit", "n/a"), ("n/a", None, "5")
    )
    run(WeeklyRiskScores, audit_risks=on_time_risks)
    job = run(
        WeeklyRiskScores, finding_risks=make_risks(("2024-01-01", None, "8.5")) * 2
    )
    assert collect_sorted_rows(job.weeks.read()) == [
        (date(2024, 1, 1), None, 3, 3, 2, 7.0, 8.5),
        (date(2024, 12, 30), "Credit", 1, 0, 0, None, None),
    ]


def test_weekly_aggregate_includes_very_large_score(run):
    scores = [("2024-01-01", score) for score in ("10000000000000", "2", "2", "2")]
    job = run(
        WeeklyRiskScores, audit_risks=make_records("assessment_date risk_score", scores)
    )
    assert collect_sorted_rows(job.weeks.read()) == [
        (date(2024, 1, 1), None, 4, 4, 1, (1e13 + 6) / 4, 1e13)
    ]


def test_findings_join_high_risk_scores_regardless_of_arrival_order(run):
    def make_findings(*finding_ids):
        return make_records(
            "finding_id audit_id opened_date",
            [(id_, "AU1", "2024-03-01") for id_ in finding_ids],
        )

    def make_risks(*rows):
        return make_records(
            "finding_id finding_risk_id risk_score assessment_date", rows
        )

    first_batch_risks = make_risks(
        ("A", "same day", "8", "2024-03-01"), ("B", "risk first", "9", "2024-03-31")
    )
    second_batch_risks = make_risks(
        ("A", "finding first", "9", "2024-03-02"),
        ("A", "too late", "9", "2024-04-01"),
        ("A", "too early", "9", "2024-02-29"),
        ("B", "too low", "7.99", "2024-03-02"),
    )
    run(
        EarlyHighRiskLinks, findings=make_findings("A"), finding_risks=first_batch_risks
    )
    job = run(
        EarlyHighRiskLinks,
        findings=make_findings("B", "B"),
        finding_risks=second_batch_risks,
    )
    expected = [("finding first",), ("risk first",), ("risk first",), ("same day",)]
    assert collect_sorted_rows(job.matches.read(), "finding_risk_id") == expected


def test_running_query_processes_new_files_as_they_arrive(spark, tmp_path, inbox):
    job = RagEscalations(spark, str(inbox), str(tmp_path / "job"))
    query = job.start("100 milliseconds")
    try:
        for day, rag_status in enumerate(["Green", "Red"], start=1):
            rows = [update(day, day, finding_id="A", finding_rag_status=rag_status)]
            write_table(tmp_path / "next.parquet", "finding_updates", rows)
            (tmp_path / "next.parquet").rename(inbox / f"{day}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.escalations.read(), "update_id", "to_rag") == [
        (2, "Red")
    ]
