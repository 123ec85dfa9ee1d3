"""Edge-case tests for the analyses, using small synthetic registers with hand-computed results."""

from __future__ import annotations

from datetime import date
from hashlib import sha256
from itertools import zip_longest
from math import log

import pytest

from auditlake.analytics import queries as analytics
from auditlake.changes import queries as changes
from auditlake.changes.reports import RiskReport
from auditlake.changes.store import FindingsStore
from auditlake.learning.entities import forecast_scores
from auditlake.plans import queries as plans
from auditlake.plans import steps
from auditlake.plans.register import Register
from auditlake.plans.risk_report import entity_risk_evolution
from auditlake.quality import queries as quality
from auditlake.sources.folders import read_source
from tests.registers import (
    AS_OF,
    days_ago,
    make_df,
    make_records,
    collect_sorted_rows,
    update,
    write_register,
)


@pytest.fixture
def register(tmp_path):
    """Return a factory that writes a register, by default with one entity (E1) and one audit (AU1)."""
    default_tables = {
        "auditable_entities": make_records("entity_id business_unit", [("E1", "Risk")]),
        "audits": make_records("audit_id entity_id", [("AU1", "E1")]),
    }
    return lambda **tables: write_register(tmp_path, default_tables | tables)


def make_finding(finding_id, opened_days_ago, closed_days_ago=None, **fields):
    """Build a finding for audit AU1, opened and optionally closed the given number of days ago."""
    dates = {
        "opened_date": days_ago(opened_days_ago),
        "closed_date": None if closed_days_ago is None else days_ago(closed_days_ago),
    }
    return {"finding_id": finding_id, "audit_id": "AU1", **dates, **fields}


def test_means_include_very_large_scores(spark, register):
    scores = [
        ("10000000000000", 0),
        ("2", 1),
        ("2", 2),
        ("2", 3),
        ("4", 100),
        ("3", 100),
    ]
    rows = [("AU1", "R1", score, days_ago(age)) for score, age in scores]
    folder = register(
        audit_risks=make_records("audit_id risk_id risk_score assessment_date", rows)
    )
    mean = (1e13 + 6) / 4
    report = entity_risk_evolution(Register.from_bronze(spark, folder))
    assert collect_sorted_rows(
        report, "risk_score_avg_current", "risk_score_change_3m"
    ) == [(mean, mean - 3.5)]
    assert (AS_OF, mean) in collect_sorted_rows(
        analytics.rolling_risk_score(spark, folder), "assessment_date", "period_mean"
    )
    calibration = collect_sorted_rows(
        analytics.risk_rating_calibration(spark, folder),
        "assessments",
        "mean_score",
        "median_score",
    )
    assert calibration == [(6, pytest.approx((1e13 + 13) / 6, rel=1e-15), 2.5)]
    assert collect_sorted_rows(
        forecast_scores(Register.from_bronze(spark, folder).assessments, AS_OF),
        "assessments",
    ) == [(6,)]


def test_trends_include_very_large_scores(spark, register, tmp_path):
    scores = [
        ("10000000000000", 0),
        ("2", 1),
        ("2", 2),
        ("2", 3),
        ("4", 100),
        ("3", 100),
    ]
    rows = [("F1", "R1", score, days_ago(age)) for score, age in scores]
    finding_risks = make_records("finding_id risk_id risk_score assessment_date", rows)
    folder = register(findings=[make_finding("F1", 200)], finding_risks=finding_risks)
    store = FindingsStore(spark, str(tmp_path / "store"))
    store.start_from(read_source(spark, folder, "findings"))
    risk_report = RiskReport(
        spark, str(tmp_path / "report"), store, Register.from_bronze(spark, folder)
    )
    risk_report.refresh()
    december_backfill = analytics.risk_trend_backfill(spark, folder).where(
        "month(reporting_date) = 12"
    )

    mean = (1e13 + 6) / 4
    for report in (
        risk_report.read(),
        december_backfill,
        analytics.risk_heatmap(spark, folder),
    ):
        assert collect_sorted_rows(
            report, "risk_score_avg_current", "risk_score_change_3m"
        ) == [(mean, mean - 3.5)]
    assert collect_sorted_rows(
        steps.period_averages(spark, folder), "risk_score_avg_current"
    ) == [(mean,)]
    assert collect_sorted_rows(
        steps.score_changes(spark, folder), "risk_score_change_3m"
    ) == [(mean - 3.5,)]


def test_forecast_handles_very_large_duplicate_counts(spark):
    rows = [
        ("E1", 9 - age / 100, date.fromisoformat(days_ago(age)), 10**17)
        for age in (0, 100, 400)
    ]
    assessments = make_df(
        spark,
        "entity_id string, risk_score double, assessment_date date, copies long",
        rows,
    )
    assert collect_sorted_rows(forecast_scores(assessments, AS_OF)) == [
        ("E1", 3 * 10**17, pytest.approx(9), pytest.approx(9.9))
    ]


def test_repeat_finding_must_open_1_to_365_days_after_closure(spark, register):
    findings = [
        make_finding("first", 600, 500),
        *(make_finding(f"gap {gap}", 500 - gap) for gap in (0, 1, 365, 366)),
    ]
    finding_risks = [
        {"finding_id": finding["finding_id"], "risk_id": "R1"} for finding in findings
    ]
    repeats = analytics.repeat_findings(
        spark, register(findings=findings, finding_risks=finding_risks)
    )
    expected = [("gap 1", "first", 1), ("gap 365", "first", 365)]
    assert (
        collect_sorted_rows(repeats, "finding_id", "previous_finding_id", "gap_days")
        == expected
    )


def test_backlog_excludes_findings_opened_and_closed_on_same_day(spark, register):
    folder = register(
        findings=[
            make_finding("A", 2, 2),
            make_finding("B", 2, 0, due_date=days_ago(2)),
        ]
    )
    backlog = analytics.daily_open_backlog(spark, folder).where(
        "opened + closed + backlog > 0"
    )
    expected = [(29, 2, 1, 1, 0), (30, 0, 0, 1, 1), (31, 0, 1, 0, 0)]
    assert [
        (backlog_date.day, *counts)
        for backlog_date, _, *counts in collect_sorted_rows(backlog)
    ] == expected


def test_open_findings_and_future_closures_are_censored(spark, register):
    findings = [
        make_finding("A", 50, 40),
        make_finding("B", 10),
        make_finding("C", 9),
        make_finding("D", 30, 10),
        make_finding("E", 25, -5),
    ]
    survival = analytics.closure_survival(spark, register(findings=findings))
    assert collect_sorted_rows(survival) == [
        ("Unknown", 10, 4, 1, 0.75),
        ("Unknown", 20, 2, 1, pytest.approx(0.375)),
    ]


def test_percentiles_are_interpolated_for_even_row_count(spark, register):
    findings = [
        make_finding(
            str(days), days, 0, finding_status="Closed", due_date=days_ago(days - 2)
        )
        for days in (1, 2, 5, 15)
    ]
    remediation_times = analytics.remediation_times(spark, register(findings=findings))
    assert collect_sorted_rows(remediation_times) == [
        ("Unknown", date(2024, 10, 1), 4, 5.75, 3.5, pytest.approx(12), 0.5)
    ]


def test_top_overdue_owners_breaks_ties_by_oldest_due_date_then_name(spark, register):
    findings = [
        make_finding(name, 50, owner=name, due_date=days_ago(9 if name == "l" else 5))
        for name in "abcdefghijkl"
    ]
    owners = analytics.top_overdue_owners(spark, register(findings=findings))
    assert collect_sorted_rows(owners, "owner_rank", "owner_key") == list(
        enumerate("LABCDEFGHI", start=1)
    )


def test_age_band_bounds_are_inclusive(spark, register):
    findings = [
        make_finding(str(days), 400, due_date=days_ago(days))
        for days in (0, 1, 30, 31, 365, 366)
    ]
    bands = analytics.overdue_ageing(spark, register(findings=findings))
    expected = [
        ("1-30", 2, 30),
        ("181-365", 1, 365),
        ("31-90", 1, 31),
        ("366+", 1, 366),
    ]
    assert (
        collect_sorted_rows(bands, "age_band", "findings", "max_days_overdue")
        == expected
    )


def test_management_rollup_excludes_self_when_hierarchy_has_cycle(spark, register):
    folder = register(
        auditors=make_records(
            "auditor_id auditor_name manager",
            [("1", "A", "B"), ("2", "B", "A"), ("3", "C", "A")],
        ),
        audits=make_records(
            "audit_id lead_auditor_id", [("AU1", "1"), ("AU2", "3"), ("AU2", "1")]
        ),
    )
    assert collect_sorted_rows(analytics.management_chain_rollup(spark, folder)) == [
        ("A", 2, 2, 1, 1, 0),
        ("B", 2, 1, 2, 2, 0),
    ]


def test_double_booking_detects_single_day_overlap(spark, register):
    audits = [
        ("AU1", "U1", days_ago(9), days_ago(5)),
        ("AU2", "U1", days_ago(5), days_ago(4)),
    ]
    folder = register(
        audits=make_records(
            "audit_id lead_auditor_id actual_start_date actual_end_date", audits
        )
    )
    assert collect_sorted_rows(analytics.auditor_double_booking(spark, folder)) == [
        ("U1", 2, 6, 1, 2, date(2024, 12, 26))
    ]


def test_updates_with_same_timestamp_are_ordered_by_update_id(spark, register):
    update_rows = [
        (3, 2, "open", 20),
        (1, 1, "Open", 1),
        (2, 2, "Closed", 10),
        (2, 2, "Closed", 10),
        (4, 3, " OPEN", 20),
    ]
    updates = [
        update(
            update_id,
            update_day,
            finding_id="F",
            finding_status=status,
            due_date=f"2025-1-{due_day}",
        )
        for update_id, update_day, status, due_day in update_rows
    ]
    folder = register(finding_updates=updates)
    history = collect_sorted_rows(
        changes.finding_history(spark, folder),
        "version_no",
        "update_id",
        "finding_status",
        "is_current",
    )
    assert history == [
        (1, 1, "Open", False),
        (2, 2, "Closed", False),
        (3, 3, "Open", True),
    ]
    transitions = collect_sorted_rows(changes.finding_status_transitions(spark, folder))
    assert transitions == [
        ("Closed", "Open", 1, 1, 0.0),
        ("Open", "Closed", 1, 1, 24.0),
    ]
    assert collect_sorted_rows(changes.due_date_extensions(spark, folder)) == [
        ("F", 2, 19, 1, date(2025, 1, 1), date(2025, 1, 20))
    ]


def make_assessments(rows, parent_column="audit_id"):
    """Build assessment records from (audit or finding ID, risk ID, score, age in days) tuples."""
    dated_rows = [
        (parent_id, risk_id, str(score), days_ago(age))
        for parent_id, risk_id, score, age in rows
    ]
    return make_records(
        f"{parent_column} risk_id risk_score assessment_date", dated_rows
    )


def day(age):
    return date.fromisoformat(days_ago(age))


def make_entities_with_score_changes(score_changes):
    """Build tables for entities E0, E1, ... in one business unit, whose scores change from 5 by the given amounts."""
    indices = range(len(score_changes))
    current_rows = [
        (f"AU{n}", "R1", 5 + change, 0) for n, change in enumerate(score_changes)
    ]
    return {
        "auditable_entities": make_records(
            "entity_id business_unit", [(f"E{n}", "Risk") for n in indices]
        ),
        "audits": make_records(
            "audit_id entity_id", [(f"AU{n}", f"E{n}") for n in indices]
        ),
        "audit_risks": make_assessments(
            [*current_rows, *((f"AU{n}", "R1", 5, 100) for n in indices)]
        ),
    }


def test_duplicate_entity_matching_is_transitive_and_accent_sensitive(spark, register):
    names = [
        ("E3", "Café-Nord"),
        ("E2", "CAFÉ NORD"),
        ("E2", "North"),
        ("E1", " north."),
        ("E4", "Cafe Nord"),
    ]
    folder = register(
        auditable_entities=make_records(
            "entity_id entity_name", [*names, ("E5", "?"), ("E6", "!")]
        )
    )
    assert collect_sorted_rows(quality.duplicate_entity_groups(spark, folder)) == [
        ("E1", "E1", 3),
        ("E2", "E1", 3),
        ("E3", "E1", 3),
        ("E4", "E4", 1),
        ("E5", "E5", 1),
        ("E6", "E6", 1),
    ]


def test_duplicate_key_report_distinguishes_null_from_empty_string(spark, register):
    auditors = [
        ("U1", None),
        ("U1", None),
        ("U2", None),
        ("U2", ""),
        ("U2", ""),
        ("U3", "a"),
        (None, "a"),
        (None, "a"),
    ]
    report = quality.duplicate_key_report(
        spark, register(auditors=make_records("auditor_id team", auditors))
    )
    assert collect_sorted_rows(report) == [
        ("auditors", "U1", 2, 1, ""),
        ("auditors", "U2", 3, 2, "team"),
    ]


def test_consistency_checks_allow_equal_dates(spark, register):
    audit_starts = [("AU1", days_ago(10)), ("AU1", days_ago(5))]
    findings = [
        make_finding("edge", 10, 0, due_date=days_ago(10), finding_status="Closed"),
        *[make_finding("early", 11, due_date=days_ago(12), finding_status="Closed")]
        * 2,
        make_finding("future", -1, -1, finding_status="Open"),
    ]
    folder = register(
        audits=make_records("audit_id actual_start_date", audit_starts),
        findings=findings,
    )
    assert collect_sorted_rows(quality.finding_consistency_checks(spark, folder)) == [
        ("early", "closed_without_date", 2),
        ("early", "due_before_opened", 2),
        ("early", "opened_before_audit", 2),
        ("future", "closed_in_future", 1),
        ("future", "dated_but_open", 1),
        ("future", "opened_in_future", 1),
    ]


def test_latest_version_ignores_newer_rejected_rows(spark, register):
    versions = [
        make_finding("F", 9, finding_title=title, updated_date=days_ago(5))
        for title in ("B", "a", None)
    ]
    versions += [
        make_finding("F", 9, finding_title="z"),
        make_finding("F", 9, 10, finding_title="z", updated_date=days_ago(0)),
    ]
    latest = quality.findings_latest_version(spark, register(findings=versions))
    assert collect_sorted_rows(latest, "finding_title", "source_rows") == [("a", 4)]


def test_quality_reports_account_for_every_source_finding(spark, register):
    findings = [
        {"opened_date": "soon"},
        make_finding("backwards", 1, 2),
        make_finding("lost", 1, audit_id="au1"),
        make_finding("unowned", 1, audit_id="AU2"),
        make_finding("green", 1, 1),
        *[make_finding("amber", 1, finding_rag_status=" a")] * 2,
    ]
    folder = register(
        audits=make_records(
            "audit_id entity_id", [("AU1", "E1"), ("AU1", "E1"), ("AU2", "E2")]
        ),
        findings=findings,
        finding_risks=make_records(
            "finding_id", [("backwards",), ("lost",), ("unheard of",)]
        ),
    )
    assert collect_sorted_rows(
        quality.findings_quarantine(spark, folder), "finding_id", "reasons"
    ) == [
        (None, "missing_finding_id,missing_audit_id,unreadable_opened_date"),
        ("backwards", "closed_before_opened"),
    ]
    assert collect_sorted_rows(quality.findings_reconciliation(spark, folder)) == [
        ("no_audit", 1, 1),
        ("no_entity", 1, 1),
        ("not_amber", 1, 1),
        ("rejected", 2, 1),
        ("reported", 2, 1),
    ]
    assert collect_sorted_rows(quality.orphan_references(spark, folder)) == [
        ("audits.entity_id", "E2", "parent_missing", 1),
        ("audits.lead_auditor_id", None, "null_key", 3),
        ("finding_risks.finding_id", "backwards", "parent_rejected", 1),
        ("finding_risks.finding_id", "unheard of", "parent_missing", 1),
        ("findings.audit_id", None, "null_key", 1),
        ("findings.audit_id", "au1", "parent_missing", 1),
    ]


def test_risk_catalogue_breaks_name_ties_lexicographically(spark, register):
    rows = [
        ("R1", "fraud", "IT"),
        ("R1", "Fraud", ""),
        ("R1", " ", ""),
        ("R1", "", None),
        ("R2", None, None),
    ]
    catalogue = quality.risk_catalogue(
        spark,
        register(audit_risks=make_records("risk_id risk_name risk_category", rows)),
    )
    assert collect_sorted_rows(catalogue) == [
        ("R1", "Fraud", "IT", 4, 2, 0.25, None, None),
        ("R2", None, None, 1, 0, 0, None, None),
    ]


def test_unmapped_codes_trims_spaces_but_not_tabs(spark, register):
    findings = [
        make_finding("F", 1, finding_status=status)
        for status in (" open ", "open\t", "OPEN\t", " ", None)
    ]
    unmapped = quality.unmapped_codes(spark, register(findings=findings)).where(
        "code_column = 'finding_status'"
    )
    assert collect_sorted_rows(unmapped.drop("code_column")) == [
        (None, 1, 1, 0.2),
        ("", 1, 1, 0.2),
        ("OPEN\t", 2, 1, 0.4),
    ]


def test_change_report_marks_finding_removed_after_invalid_update(spark, register):
    before = [
        make_finding(finding_id, 9, finding_status="Open")
        for finding_id in ("closed", "respelt", "spoilt")
    ]
    after = [
        make_finding("closed", 9, 1, finding_status="Closed"),
        make_finding("new", 1),
        make_finding("respelt", 9, finding_status=" OPEN"),
        make_finding("spoilt", 9, 10),
    ]
    folder = register(
        findings=before,
        finding_updates=[update(n, 1, **row) for n, row in enumerate(after)],
    )
    assert collect_sorted_rows(
        changes.findings_change_report(spark, folder).drop("rag_before", "rag_after")
    ) == [
        ("closed", "changed", "finding_status,closed_date", "Open", "Closed"),
        ("new", "added", None, None, "Unknown"),
        ("spoilt", "removed", None, "Open", None),
    ]


def test_audit_coverage_expires_after_365_days(spark, register):
    audit_ends = [
        ("E1", "Completed", 365),
        ("E2", "Completed", 366),
        ("E2", "Planned", 0),
        ("E3", "Completed", -1),
    ]
    folder = register(
        auditable_entities=make_records(
            "entity_id status",
            [("E1", "Active"), ("E2", "Active"), ("E3", "Active"), ("E4", "")],
        ),
        audits=make_records(
            "entity_id audit_status actual_end_date",
            [(*audit, days_ago(age)) for *audit, age in audit_ends],
        ),
    )
    gaps = analytics.audit_coverage_gaps(spark, folder)
    assert collect_sorted_rows(gaps) == [
        ("E2", day(366), 366, True, 0),
        ("E3", None, None, False, 0),
    ]


def test_early_starts_offset_late_starts_in_mean_delay(spark, register):
    audits = [
        ("Completed", "2024-03-31", "2024-04-05", "2024-04-08"),
        ("Completed", "2024-01-03", "2024-01-01", "2023-12-31"),
        ("Cancelled", "2024-01-01", None, None),
    ]
    folder = register(
        audits=make_records(
            "audit_status planned_start_date actual_start_date actual_end_date", audits
        )
    )
    assert collect_sorted_rows(analytics.audit_plan_delivery(spark, folder)) == [
        (date(2024, 1, 1), None, 3, 2, 1, 1, 1.5, 3)
    ]


def test_duplicate_audits_do_not_inflate_rotation_runs_or_rating_migrations(
    spark, register
):
    satisfactory = "Satisfactory"
    unsatisfactory = "Unsatisfactory"
    audits = [
        (
            f"AU{n}",
            "E1",
            "Completed",
            days_ago(100 - 10 * n),
            lead_id,
            unsatisfactory if n == 5 else satisfactory,
        )
        for n, lead_id in enumerate(["U1", "U1", "U2", "U1", "U1", "U1"])
    ]
    folder = register(
        auditors=make_records("auditor_id", [("U1",), ("U3",)]),
        audits=make_records(
            "audit_id entity_id audit_status actual_end_date lead_auditor_id audit_rating",
            audits * 2,
        ),
        findings=[
            make_finding("F1", 9, due_date=days_ago(1)),
            make_finding("F2", 9, due_date=days_ago(0), finding_rag_status="A"),
        ],
    )
    assert collect_sorted_rows(analytics.auditor_rotation_runs(spark, folder)) == [
        ("E1", 1, "U1", 3, day(70), day(50))
    ]
    assert collect_sorted_rows(analytics.audit_rating_migration(spark, folder)) == [
        (satisfactory, satisfactory, 4, 0.8, 10),
        (satisfactory, unsatisfactory, 1, 0.2, 10),
    ]
    assert collect_sorted_rows(analytics.auditor_scorecard(spark, folder)) == [
        ("U1", 5, 1, 1, 2, 1, 1),
        ("U3", 0, 0, 0, 0, 0, 0),
    ]


def test_same_day_assessments_use_max_score(spark, register):
    scores = [
        ("R1", 8, 900),
        ("R1", 2, 900),
        ("R1", 9, 200),
        ("R1", 7.9, 91),
        ("R1", 8, -1),
        ("R2", 8, 90),
    ]
    folder = register(
        audit_risks=make_assessments(("AU1", *score) for score in scores),
        findings=[make_finding("F", 999)],
        finding_risks=make_assessments(
            [("F", "R1", 8, age) for age in (901, 900, 91)], "finding_id"
        ),
    )
    assert collect_sorted_rows(analytics.current_risk_register(spark, folder)) == [
        ("E1", "R1", 4, day(91), 8, day(200), 9, True, True),
        ("E1", "R2", 1, day(90), 8, None, None, True, False),
    ]
    comparison = analytics.finding_score_vs_audit_score(spark, folder)
    assert collect_sorted_rows(
        comparison, "assessment_date", "audit_score", "newly_high"
    ) == [
        (day(901), None, False),
        (day(900), 8, False),
        (day(91), 7.9, True),
    ]


def test_high_risk_period_ends_only_when_score_drops_below_threshold(spark, register):
    scores = [(8, 900), (2, 900), (9, 200), (7.9, 91), (8, -1)]
    periods = analytics.high_risk_spells(
        spark,
        register(
            audit_risks=make_assessments(("AU1", "R1", *score) for score in scores)
        ),
    )
    assert collect_sorted_rows(periods) == [
        ("E1", "R1", day(900), day(200), 2, 9, day(91)),
        ("E1", "R1", day(-1), day(-1), 1, 8, None),
    ]


def test_repeat_chain_resolves_to_root_finding(spark, register):
    findings = [
        make_finding("A", 900, 800),
        make_finding("B", 500, 400),
        make_finding("C", 100),
    ]
    finding_risks = make_records(
        "finding_id risk_id", [(finding_id, "R1") for finding_id in "ABC"]
    )
    chains = analytics.repeat_finding_chains(
        spark, register(findings=findings, finding_risks=finding_risks)
    )
    assert collect_sorted_rows(chains) == [
        ("E1", "R1", "B", "A", 1, day(900), 400),
        ("E1", "R1", "C", "A", 2, day(900), 800),
    ]


def test_risk_cooccurrence_requires_five_shared_entities(spark, register):
    tables = make_entities_with_score_changes([0] * 6)
    tables["audit_risks"] += make_assessments(
        (f"AU{n}", risk_id, 1, 0)
        for risk_id, entity_count in (("R2", 5), ("R3", 4))
        for n in range(entity_count)
    )
    assert collect_sorted_rows(
        analytics.risk_cooccurrence(spark, register(**tables))
    ) == [("R1", "R2", 5, 6, 5, 1)]


def test_trend_and_outlier_thresholds_are_exclusive(spark, register):
    folder = register(**make_entities_with_score_changes([-1.5, -0.5, 0, 0, 0.5, 1.75]))
    outliers = analytics.entity_peer_outliers(spark, folder)
    assert collect_sorted_rows(
        outliers, "entity_id", "peer_median", "peer_mad", "is_outlier"
    ) == [(f"E{n}", 0, 0.5, n == 5) for n in range(6)]
    assert collect_sorted_rows(analytics.top_deteriorating_entities(spark, folder)) == [
        ("Risk", "E5", 1, 1.75, "R1", 6.75)
    ]
    assert collect_sorted_rows(plans.dashboard_kpi_cube(spark, folder)) == [
        (all_units, all_regions, None if all_units else "Risk", None, 6, 1, 1, 0, 0, 0)
        for all_units in (False, True)
        for all_regions in (False, True)
    ]


def make_category_assessments(rows):
    """Build assessment records for audit AU1 from (category, score, age in days) tuples."""
    rows = [("AU1", category, score, days_ago(age)) for category, score, age in rows]
    return make_records("audit_id risk_category risk_score assessment_date", rows)


def test_type_inference_widens_on_a_single_nonconforming_value(spark, register):
    columns = {
        "audit_risk_id": ["-1", "9" * 18],
        "risk_id": ["1", "9" * 19],
        "risk_name": ["1", "1."],
        "risk_rating": ["1", "\t1"],
        "risk_score": ["7", "\u00a0+8 ", "-9.50", "  "],
        "assessment_date": ["2024-2-29", "2024/12/31 10:00"],
        "created_date": ["2024-02-29", "2023-02-29"],
    }
    folder = register(
        audit_risks=make_records(" ".join(columns), zip_longest(*columns.values()))
    )
    assert collect_sorted_rows(
        quality.source_type_inference(spark, folder)
        .where("source = 'audit_risks'")
        .drop("source")
    ) == [
        ("assessment_date", 8, 2, 0, 0, 2, "date"),
        ("audit_id", 2, 0, 0, 0, 0, "string"),
        ("audit_risk_id", 1, 2, 2, 2, 0, "bigint"),
        ("created_date", 9, 2, 0, 0, 1, "string"),
        ("risk_category", 5, 0, 0, 0, 0, "string"),
        ("risk_id", 3, 2, 1, 2, 0, "double"),
        ("risk_name", 4, 2, 1, 1, 0, "string"),
        ("risk_rating", 6, 2, 1, 1, 0, "string"),
        ("risk_score", 7, 3, 2, 3, 0, "double"),
        ("updated_date", 10, 0, 0, 0, 0, "string"),
    ]


def test_date_parsing_accepts_only_complete_year_first_dates(spark, register):
    march_5_variants = [
        "2024-03-05",
        "2024/3/5",
        "\u00a02024-03-05 ",
        "2024-03-05T23:30:00-08:00",
        "2024-03-05 10:00 or so",
    ]
    parseable = dict.fromkeys(march_5_variants, date(2024, 3, 5)) | {
        "1900-01-01": date(1900, 1, 1),
        "9999-12-31": date.max,
    }
    unparseable = [
        "2024-02-30",
        "2024-03",
        "2024",
        "05/03/2024",
        "2024-03-05 approx",
        "0000-01-01",
        "n/a",
    ]
    raw_values = [*parseable, *unparseable, "2024-03-05", "n/a"]
    folder = register(findings=[{"due_date": value} for value in [*raw_values, None]])
    expected = [
        ("findings", "due_date", value, parseable.get(value), raw_values.count(value))
        for value in sorted(set(raw_values))
    ]
    assert collect_sorted_rows(quality.source_date_parsing(spark, folder)) == expected


def test_column_profile_distinguishes_blank_from_padded_and_breaks_ties_by_code_point(
    spark, register
):
    folder = register(
        auditors=[
            {"team": team}
            for team in ["b", "b", "B", "B", " ", "", "\u00a0x", "😀😀😀", None]
        ]
    )
    profile = quality.source_column_profile(spark, folder).where(
        "column_name IN ('email', 'team', 'due_date')"
    )
    assert collect_sorted_rows(profile) == [
        ("auditors", "email", 9, 9, 0, 0, 0, None, None, 0),
        ("auditors", "team", 9, 1, 2, 1, 6, 3, "B", 2),
        ("findings", "due_date", 0, 0, 0, 0, 0, None, None, 0),
    ]


def test_heatmap_counts_day_90_in_both_periods_and_deduplicates_entities_per_unit(
    spark, register
):
    credit_rows = [
        ("Credit", score, age)
        for score, age in [("8", -1), ("5", 90), ("7", 180), ("1", 181), ("n/a", 0)]
    ]
    folder = register(
        auditable_entities=make_records(
            "entity_id business_unit", [("E1", "Risk"), ("E1", "Risk"), ("E1", None)]
        ),
        audit_risks=make_category_assessments(
            [*credit_rows, (None, "1.505", 0), (None, "1", 91)]
        ),
    )
    cells = [
        (None, 2, 1, 0, 1.505, 1.0, 0.51, "Deteriorating"),
        ("Credit", 5, 1, 1, 6.5, 6.0, 0.5, "Stable"),
    ]
    expected = [(unit, *cell) for unit in (None, "Risk") for cell in cells]
    assert collect_sorted_rows(analytics.risk_heatmap(spark, folder)) == expected


def test_backfill_excludes_scores_after_each_reporting_date(spark, register):
    folder = register(
        audit_risks=make_category_assessments(
            [(None, "4", 180), (None, "6", 30), (None, "9", -1)]
        )
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(analytics.risk_trend_backfill(spark, folder))
    ] == [
        (None, None, None, "Stable", None),
        *[(None, None, None, "Stable", "Stable")] * 5,
        *[(4.0, None, None, "Stable", "Stable")] * 3,
        *[(None, 4.0, None, "Stable", "Stable")] * 2,
        (6.0, 4.0, 2.0, "Deteriorating", "Stable"),
    ]


def test_drift_period_and_score_bounds_are_inclusive(spark, register):
    included = [("10", 90), ("9", -1), ("1", 360), ("1.99", 450)]
    excluded = [("5", 91), ("5", 359), ("5", 451), ("0.99", 0), ("10.01", 0)]
    rows = [("Credit", *score) for score in included + excluded] + [
        (None, "5", 0),
        (None, "5.9", 400),
        ("IT", "5", 200),
    ]
    # Two score bands swap shares of 3/11 and 1/11 between the periods; the others are unchanged.
    assert collect_sorted_rows(
        analytics.score_distribution_drift(
            spark, register(audit_risks=make_category_assessments(rows))
        )
    ) == [
        (None, 1, 1, pytest.approx(0)),
        ("Credit", 2, 2, pytest.approx(4 / 11 * log(3))),
    ]


def test_entity_pagerank_is_distributed_to_high_risks_by_edge_weight(spark, register):
    rows = [("AU1", "R1", "8")] * 3 + [
        ("AU1", "R2", "10"),
        ("AU1", "R3", "7.99"),
        ("AU1", None, "9"),
    ]
    ranks = analytics.systemic_risk_rank(
        spark, register(audit_risks=make_records("audit_id risk_id risk_score", rows))
    )
    # Each iteration updates the entity's rank e to 0.05 + 0.85 (1 - e), which oscillates around 18/37.
    previous_rank, final_rank = (
        18 / 37 + (1 / 3 - 18 / 37) * (-0.85) ** iterations for iterations in (19, 20)
    )
    assert collect_sorted_rows(ranks) == [
        ("entity", "E1", 2, pytest.approx(final_rank)),
        ("risk", "R1", 1, pytest.approx(0.05 + 0.85 * previous_rank * 3 / 4)),
        ("risk", "R2", 1, pytest.approx(0.05 + 0.85 * previous_rank / 4)),
    ]


def test_retest_sample_rounds_size_up_and_is_reproducible(spark, register):
    def make_closed_finding(finding_id, severity, age=0, status="Closed"):
        return make_finding(
            finding_id, 400, age, finding_status=status, finding_severity=severity
        )

    findings = [
        make_closed_finding("2023", "Critical", 366),
        make_closed_finding("2025", "Critical", -1),
        make_closed_finding("open", "Critical", 0, "Open"),
    ]
    expected = []
    for severity, (stratum_size, sample_size) in {
        "Critical": (2, 2),
        "High": (5, 2),
        "Medium": (20, 1),
        "Low": (21, 2),
    }.items():
        finding_ids = [f"{severity} {n}" for n in range(stratum_size)]
        findings += [
            make_closed_finding(finding_id, severity, 365 * (n % 2))
            for n, finding_id in enumerate(finding_ids)
        ] * 2
        finding_ids.sort(
            key=lambda finding_id: sha256(
                f"retest-2024:{finding_id}".encode()
            ).hexdigest()
        )
        expected += [
            (finding_id, "AU1", severity, rank, sample_size, stratum_size)
            for rank, finding_id in enumerate(finding_ids[:sample_size], 1)
        ]
    assert collect_sorted_rows(
        analytics.closed_finding_retest_sample(spark, register(findings=findings))
    ) == sorted(expected)
