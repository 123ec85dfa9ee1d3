"""Tests comparing sketch-based approximate aggregates with exact results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from auditlake.analytics.queries import approx_days_open_quantiles, approx_risk_reach
from auditlake.plans.queries import risk_assessments
from auditlake.plans.register import Register
from tests.registers import collect_sorted_rows


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_days_open_quantiles_have_rank_error_within_half_a_percent(
    spark, folder
):
    days_open_by_group = defaultdict(list)
    group_columns = ("finding_status", "finding_severity", "finding_rag_status")
    for *key, days_open in collect_sorted_rows(
        Register.from_bronze(spark, folder).findings, *group_columns, "days_open"
    ):
        days_open_by_group[tuple(key)].append(days_open)

    estimates = collect_sorted_rows(approx_days_open_quantiles(spark, folder))
    assert [row[:4] for row in estimates] == [
        (*key, len(values)) for key, values in days_open_by_group.items()
    ]
    for row in estimates:
        values = days_open_by_group[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)


def test_approx_risk_reach_is_within_five_percent_of_exact_distinct_count(
    spark, folder
):
    entity_ids_by_group = defaultdict(list)
    assessments = risk_assessments(spark, folder).select(
        "entity_id", "risk_id", "assessment_date"
    )
    for entity_id, risk_id, assessment_date in assessments.dropna().collect():
        for quarter in (
            date(assessment_date.year, (assessment_date.month - 1) // 3 * 3 + 1, 1),
            None,
        ):
            entity_ids_by_group[risk_id, quarter].append(entity_id)

    estimates = collect_sorted_rows(approx_risk_reach(spark, folder))
    assert len(estimates) == len(entity_ids_by_group)
    for risk_id, quarter, count, estimate in estimates:
        exact = len(set(entity_ids_by_group[risk_id, quarter]))
        assert count == len(entity_ids_by_group[risk_id, quarter])
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)
