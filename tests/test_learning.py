"""Tests for the ML models: holdout accuracy, data leakage and determinism.

All finding text is synthetic.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from auditlake.learning import (
    entities,
    lateness,
    queries,
    severity,
    suggestions,
    themes,
)
from auditlake.plans.queries import risk_assessments
from auditlake.plans.register import Register
from auditlake.quality.master_data import get_latest_versions
from tests.registers import AS_OF, make_df, collect_sorted_rows

CUTOFF_DATE = date(2024, 7, 1)
EARLY, LATE = date(2024, 6, 30), CUTOFF_DATE


@pytest.fixture(scope="module")
def current_findings(spark, sample_folder):
    return get_latest_versions(
        Register.from_bronze(spark, sample_folder).findings
    ).collect()


def test_late_closure_model_meets_auc_and_calibration_thresholds(
    spark, sample_folder, current_findings
):
    predictions = queries.late_closure_prediction(spark, sample_folder).toPandas()
    assert (
        predictions.finding_id.is_unique
        and predictions.late_probability.between(0, 1).all()
    )
    assert dict(zip(predictions.finding_id, predictions.was_late)) == {
        row.finding_id: (
            (row.closed_date or date.max) > row.due_date
            if row.due_date < AS_OF
            else None
        )
        for row in current_findings
        if row.due_date and row.due_date >= CUTOFF_DATE
    }

    labelled = predictions.dropna()
    is_late = labelled.was_late.astype(bool)
    auc = (
        labelled.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert auc >= 0.7
    assert abs(labelled.late_probability.mean() - is_late.mean()) <= 0.06


def test_late_closure_model_has_no_target_leakage(spark, awkward_folder):
    register = Register.from_bronze(spark, awkward_folder)
    findings_df = get_latest_versions(register.findings)
    is_before_cutoff = col("due_date") < CUTOFF_DATE
    outcome_columns = [
        "finding_status",
        "finding_rag_status",
        "closed_date",
        "days_open",
        "is_overdue",
    ]
    masked_df = findings_df.withColumns(
        {name: when(is_before_cutoff, col(name)) for name in outcome_columns}
    )

    def predict_probabilities(df):
        predictions_df = lateness.predict_late_closure(
            df, register.audits, register.entities, CUTOFF_DATE, AS_OF
        )
        return dict(
            collect_sorted_rows(predictions_df, "finding_id", "late_probability")
        )

    baseline = predict_probabilities(findings_df)
    assert [(id_,) for id_ in baseline] == collect_sorted_rows(
        findings_df.where(~is_before_cutoff), "finding_id"
    )
    assert predict_probabilities(masked_df) == pytest.approx(baseline)


def test_severity_model_meets_accuracy_threshold(
    spark, sample_folder, current_findings
):
    predictions = queries.severity_suggestion(spark, sample_folder).toPandas()
    assert (
        predictions.finding_id.is_unique
        and predictions.confidence.between(0.25, 1).all()
    )
    assert dict(zip(predictions.finding_id, predictions.finding_severity)) == {
        row.finding_id: row.finding_severity
        for row in current_findings
        if row.opened_date >= CUTOFF_DATE or row.finding_severity == "Unknown"
    }
    labelled = predictions[predictions.finding_severity != "Unknown"]
    assert (labelled.suggested_severity == labelled.finding_severity).mean() >= 0.7


def test_severity_model_trains_only_on_text_before_cutoff(spark):
    training_rows = [
        ("Low", EARLY, "Typo", None),
        ("Critical", EARLY, None, "fraud"),
    ] * 5
    scoring_rows = [
        *[("Low", LATE, "FRAUD", None)] * 20,
        ("Unknown", EARLY, None, "so " * 20_000 + "typo"),
        ("High", LATE, None, None),
    ]
    schema = "finding_severity string, opened_date date, finding_title string, finding_description string"
    rows = [
        (finding_id, *row)
        for finding_id, row in enumerate(training_rows + scoring_rows)
    ]
    predictions_df = severity.suggest_severity(
        make_df(spark, f"finding_id int, {schema}", rows), CUTOFF_DATE
    )
    *rows_with_text, (_, _, confidence) = collect_sorted_rows(
        predictions_df, "finding_id", "suggested_severity", "confidence"
    )
    assert [label for _, label, _ in rows_with_text] == ["Critical"] * 20 + ["Low"]
    assert confidence == pytest.approx(0.5, abs=0.01)


def test_segments_have_low_inertia_and_are_ordered_by_mean_score(spark, sample_folder):
    segments = queries.entity_risk_segments(spark, sample_folder).toPandas()
    features = segments[list(entities.SEGMENT_FEATURES)]
    assessments = (
        risk_assessments(spark, sample_folder)
        .where("risk_score BETWEEN 1 AND 10")
        .toPandas()
    )
    expected = assessments.groupby("entity_id").risk_score.agg(
        [
            "mean",
            lambda scores: scores.max() - scores.min(),
            lambda scores: (scores >= 8).mean(),
        ]
    )
    assert len(segments) == len(expected)
    assert features.to_numpy() == pytest.approx(
        expected.loc[segments.entity_id].to_numpy()
    )

    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(segments.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.4 * (features**2).sum().sum()
    assert list(segments.groupby("segment").mean_score.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_segmentation_groups_identical_features_and_weights_duplicates(spark):
    rows = [
        ("A", 2.0, 1),
        ("A", 11.0, 1),
        ("B", 2.0, 5),
        ("C", 9.0, 3),
        ("C", 1.0, 1),
        (None, 5.0, 1),
    ]
    assessments_df = make_df(
        spark, "entity_id string, risk_score double, copies long", rows
    )
    expected = [
        ("A", 2.0, 0.0, 0.0, 1),
        ("B", 2.0, 0.0, 0.0, 1),
        ("C", 7.0, 8.0, 0.75, 2),
    ]
    assert (
        collect_sorted_rows(entities.segment_entities_by_risk(assessments_df))
        == expected
    )


def test_segments_do_not_depend_on_partitioning(spark, sample_folder, configure):
    expected = collect_sorted_rows(queries.entity_risk_segments(spark, sample_folder))
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_rows(queries.entity_risk_segments(spark, sample_folder))
        == expected
    )


def split_risk_histories(spark, folder):
    """Return each entity's risk IDs, split into those assessed before the cutoff and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    assessments_df = risk_assessments(spark, folder).select(
        "entity_id", "risk_id", "assessment_date"
    )
    for entity, risk, assessment_date in assessments_df.dropna().collect():
        (before if assessment_date < CUTOFF_DATE else after)[entity].add(risk)
    return before, after


@pytest.mark.parametrize(
    ("folder", "gain"), [("sample_folder", 1.2), ("awkward_folder", 0)]
)
def test_suggested_risks_are_unassessed_and_beat_popularity_baseline(
    spark, request, folder, gain
):
    folder = request.getfixturevalue(folder)
    before, after = split_risk_histories(spark, folder)
    popularity = Counter(risk for risks in before.values() for risk in risks)
    ranked_risks = sorted(popularity, key=lambda risk: (-popularity[risk], risk))
    baseline = {
        entity: [risk for risk in ranked_risks if risk not in assessed][:5]
        for entity, assessed in before.items()
    }

    suggested = collect_sorted_rows(queries.unassessed_risk_suggestions(spark, folder))
    assert [row[:2] for row in suggested] == [
        (entity, i + 1)
        for entity in sorted(baseline)
        for i in range(len(baseline[entity]))
    ]
    assert len({(entity, risk) for entity, _, risk, _ in suggested}) == len(suggested)
    for entity, _, risk, assessed_later in suggested:
        assert risk in popularity and risk not in before[entity]
        assert assessed_later == (risk in after[entity])
    baseline_hits = sum(
        len(after[entity].intersection(risks)) for entity, risks in baseline.items()
    )
    assert sum(row[3] for row in suggested) >= gain * baseline_hits


def test_risk_first_seen_after_cutoff_is_never_suggested(spark):
    rows = [
        ("A", "old", EARLY),
        ("B", "other", EARLY),
        ("B", "old", LATE),
        ("C", "new", LATE),
    ]
    assessments_df = make_df(
        spark, "entity_id string, risk_id string, assessment_date date", rows
    )
    expected = [("A", 1, "other", False), ("B", 1, "old", True)]
    assert (
        collect_sorted_rows(suggestions.suggest_risks(assessments_df, CUTOFF_DATE))
        == expected
    )


def test_recovers_ground_truth_themes_despite_boilerplate_text(spark):
    rng = random.Random(0)
    true_themes = [
        ["door locks", "visitor badges", "fire drills"],
        ["tax returns", "expense claims"],
        ["server patches", "backup tapes"],
        ["staff rotas", "leave requests"],
    ]
    rows, expected = [], []
    for audit_index in range(160):
        theme = true_themes[audit_index % len(true_themes)]
        for subject in rng.choices(theme, k=4):
            title = f"{rng.choice(['Weak', 'Late'])} oversight of {subject.title()}"
            description = f"Testing showed that {subject} lacked papers. Management agreed to act."
            rows.append(
                (
                    len(rows),
                    f"audit-{audit_index}",
                    rng.choice([title] * 9 + [None]),
                    description,
                )
            )
            expected.append((subject, sorted(theme)))
    rows.append((len(rows), "audit-0", None, None))
    expected.append((None, [themes.UNCLASSIFIED_THEME]))

    schema = "finding_id int, audit_id string, finding_title string, finding_description string"
    actual = collect_sorted_rows(
        themes.assign_finding_themes(make_df(spark, schema, rows))
    )
    assert [
        (subject, sorted(theme.split(", "))) for _, subject, theme, _ in actual
    ] == expected
    assert {(theme, size) for *_, theme, size in actual} == set(
        Counter(row[2] for row in actual).items()
    )


@pytest.mark.parametrize("folder", ["empty_folder", "worked_folder"])
@pytest.mark.parametrize(
    ("query", "worked_rows"),
    [
        (queries.late_closure_prediction, 4),
        (queries.severity_suggestion, 5),
        (queries.entity_risk_segments, 3),
        (queries.unassessed_risk_suggestions, 0),
        (queries.finding_themes, 5),
    ],
)
def test_models_handle_insufficient_training_data(
    spark, request, folder, query, worked_rows
):
    result_df = (
        query(spark, request.getfixturevalue(folder))
        .drop("subject", "was_late")
        .dropna()
    )
    assert result_df.count() == (worked_rows if folder == "worked_folder" else 0)
