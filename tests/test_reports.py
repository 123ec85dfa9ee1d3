"""Tests for the silver tables, gold reports and dashboard against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from auditlake.plans import dashboard, queries
from auditlake.plans.amber_report import amber_findings
from auditlake.plans.dashboard import Selection
from auditlake.plans.register import Register
from auditlake.plans.risk_report import ENTITY_COLUMNS, entity_risk_evolution
from auditlake.quality.findings import rejected_findings
from auditlake.sources.folders import read_source, table_path
from auditlake.sources.scratch import materialise
from tests.registers import AS_OF, collect_sorted_rows, worked_example, write_register

AGEING_COLUMNS = (
    "finding_id",
    "finding_status",
    "finding_rag_status",
    "days_open",
    "is_overdue",
)
VALID_FINDINGS = [
    ("FN1", "Open", "Amber", 30, True),
    ("FN2", "Closed", "Amber", 20, False),
    ("FN3", "In Progress", "Unknown", 10, False),
    ("FN4", "Unknown", "Green", 20, True),
    ("FN6", "Open", "Amber", -2, False),
]


@pytest.fixture(scope="module")
def register(spark, worked_folder):
    return Register.from_bronze(spark, worked_folder, AS_OF)


@pytest.fixture(scope="module")
def report(register):
    return materialise(entity_risk_evolution(register))


def test_findings_are_validated_after_parsing(register):
    assert collect_sorted_rows(register.findings, *AGEING_COLUMNS) == VALID_FINDINGS


def test_silver_accepts_typed_bronze_and_preserves_lineage(
    spark, worked_folder, tmp_path
):
    typed_df = read_source(spark, worked_folder, "findings").withColumns(
        {
            "opened_date": col("opened_date").try_cast("timestamp_ntz"),
            "due_date": col("due_date").try_cast("date"),
            "_batch_id": lit("earlier"),
        }
    )
    typed_df.write.parquet(table_path(str(tmp_path), "findings"))
    silver_df = queries.silver_findings(spark, str(tmp_path))
    assert collect_sorted_rows(silver_df, *AGEING_COLUMNS, "_batch_id") == [
        (*row, "earlier") for row in VALID_FINDINGS
    ]


def test_silver_and_quarantine_counts_reconcile_with_bronze(spark, awkward_folder):
    bronze_df = read_source(spark, awkward_folder, "findings")
    valid_df = Register.from_bronze(spark, awkward_folder).findings
    assert valid_df.count() + rejected_findings(bronze_df).count() == bronze_df.count()


def test_risk_report_matches_expected_rows(report):
    assert collect_sorted_rows(report.drop(*ENTITY_COLUMNS[1:])) == [
        ("E1", 8.0, 6.0, 2.0, 5.0, 3.0, 1.0, 7.0, 5, 1, 2, 1)
        + ("Unsatisfactory", date(2025, 1, 15), "Deteriorating", AS_OF),
        ("E2", 5.5, 5.0, 0.5, None, None, None, None, 2, 0, 0, 0)
        + ("Needs Improvement", None, "Stable", AS_OF),
        ("E3", None, None, None, None, None, None, None, None, None, 0, 0)
        + (None, None, "Stable", AS_OF),
        ("E4", 3.0, 8.0, -5.0, None, None, None, None, 2, 1, 0, 0)
        + ("Unsatisfactory", date(2024, 9, 30), "Improving", AS_OF),
    ]


def test_amber_report_matches_expected_rows(register):
    actual = collect_sorted_rows(
        amber_findings(register), "finding_id", "lead_auditor_name", "linked_risk_count"
    )
    assert actual == [("FN1", "First Auditor", 2), ("FN2", None, 0)]


def test_duplicate_finding_is_weighted_twice_but_counted_once(spark, tmp_path):
    tables = worked_example()
    tables["findings"].append(tables["findings"][0])
    register = Register.from_bronze(spark, write_register(tmp_path, tables), AS_OF)

    link_counts = collect_sorted_rows(
        amber_findings(register), "finding_id", "linked_risk_count"
    )
    assert link_counts == [("FN1", 4), ("FN2", 0)]
    entity_row = entity_risk_evolution(register).where("entity_id = 'E1'").first()
    assert (entity_row.risk_score_avg_current, entity_row.risk_score_avg_6m_ago) == (
        7.75,
        16 / 3,
    )
    assert (
        entity_row.total_risks,
        entity_row.amber_findings_count,
        entity_row.open_findings_count,
    ) == (5, 2, 1)


@pytest.mark.parametrize(
    ("selection", "kpis", "ranking"),
    [
        (Selection(), (4, 2, 1), ["E4", "E2", "E1", "E3"]),
        (Selection(["Risk"], ["APAC"]), (1, 0, 0), ["E3"]),
        (Selection(["Technology"], ["APAC"]), (0, 0, 0), []),
        (Selection(regions=[None]), (0, 0, 0), []),
    ],
)
def test_dashboard_applies_filters_to_kpis_and_ranking(
    report, selection, kpis, ranking
):
    page = dashboard.build_risk_dashboard(report, selection)
    assert page.options.count() == 5
    assert collect_sorted_rows(page.kpis) == [kpis]
    assert [row.entity_id for row in page.ranking.collect()] == ranking


def test_risk_report_does_not_depend_on_partitioning(spark, awkward_folder, configure):
    register = Register.from_bronze(spark, awkward_folder)
    expected = collect_sorted_rows(entity_risk_evolution(register))
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    repartitioned_register = Register(
        lambda source: register.table(source).repartition(7), AS_OF
    )
    assert (
        collect_sorted_rows(entity_risk_evolution(repartitioned_register)) == expected
    )
