"""Tests for attributing score changes to individual risks, using synthetic assessments."""

from __future__ import annotations

import random
from datetime import timedelta
from fractions import Fraction
from math import copysign

from auditlake.analytics.attribution import attribute_score_change_by_risk
from tests.registers import AS_OF, make_df, collect_sorted_rows


def split(spark, assessments):
    """Run score attribution on (entity, risk, score, age in days, copies) tuples."""
    rows = [
        (entity, risk, float(score), AS_OF - timedelta(age), n)
        for entity, risk, score, age, n in assessments
    ]
    schema = "entity_id string, risk_id string, risk_score double, assessment_date date, copies long"
    return attribute_score_change_by_risk(make_df(spark, schema, rows), AS_OF)


def test_contributions_sum_to_score_change(spark):
    # E1's mean score rises from 4 to 7.
    changed = [
        ("E1", "kept", 6, 180, 1),
        ("E1", "gone", 2, 91, 1),
        ("E1", "kept", 5, 0, 1),
        ("E1", None, 8, -30, 2),
    ]
    edge_cases = [
        ("E1", "old", 9, 181, 1),
        ("E2", "edge", 3, 90, 1),
        ("E3", "recent", 3, 89, 1),
        (None, "edge", 3, 90, 1),
    ]
    assert collect_sorted_rows(split(spark, changed + edge_cases)) == [
        ("E1", None, "new", 2, 0, 2.6667),
        ("E1", "gone", "dropped", 0, 1, 1.0),
        ("E1", "kept", "reassessed", 1, 1, -0.6667),
        ("E2", "edge", "reassessed", 1, 1, 0.0),
    ]


def test_contributions_round_half_away_from_zero(spark):
    scores = {
        "down": 4.99995,
        "nearly down": 4.999951,
        "nearly up": 5.000049,
        "up": 5.00005,
    }
    rows = [
        row
        for entity, score in scores.items()
        for row in [(entity, "R", 5, 100, 3), (entity, "R", score, 1, 7)]
    ]
    assert [
        value
        for _, value in collect_sorted_rows(
            split(spark, rows), "entity_id", "contribution"
        )
    ] == [-0.0001, 0, 0, 0.0001]


def test_contributions_match_exact_arithmetic_for_large_row_counts(spark):
    rng = random.Random(3)
    rows = [
        (
            f"E{entity}",
            f"R{risk}",
            Fraction(5_000_000 + rng.randrange(score_range), 10**6),
            age,
            rng.randrange(1, copies_limit),
        )
        for entity, (score_range, copies_limit) in enumerate(
            [(5_000_000, 10**12)] * 20 + [(300, 3)] * 400
        )
        for risk in range(2)
        for age in (10, 100)
    ]

    def compute_weighted_deviation(entity, risk, age):
        baseline_rows, period_rows = (
            [row for row in rows if (row[0], row[3]) == (entity, days)]
            for days in (100, age)
        )
        baseline = sum(row[2] * row[4] for row in baseline_rows) / sum(
            row[4] for row in baseline_rows
        )
        return sum(
            (row[2] - baseline) * row[4] for row in period_rows if row[1] == risk
        ) / sum(row[4] for row in period_rows)

    result = collect_sorted_rows(
        split(spark, rows), "entity_id", "risk_id", "contribution"
    )
    assert len(result) == len(rows) // 2
    for entity, risk, contribution in result:
        exact = compute_weighted_deviation(
            entity, risk, 10
        ) - compute_weighted_deviation(entity, risk, 100)
        assert (
            contribution
            == copysign(int(abs(exact) * 10_000 + Fraction(1, 2)), exact) / 10_000
        )
