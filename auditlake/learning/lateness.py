"""Predict which findings will miss their due date, so that follow-up can start early."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, log1p, when

from auditlake.functions.columns import sum_or_zero
from auditlake.operators.copies import COPIES_COLUMN, collapse_duplicates
from auditlake.operators.joins import skew_aware_join
from auditlake.operators.ranking import max_row_per_group
from auditlake.sources.scratch import materialise

AUDIT_FEATURES = ("audit_rating", "audit_type")
ENTITY_FEATURES = ("business_unit",)
# None of these features leaks the label.
FEATURES = (
    "finding_severity",
    *AUDIT_FEATURES,
    *ENTITY_FEATURES,
    "weeks_allowed",
    "log_weeks_allowed",
)


def predict_late_closure(
    current_findings: DataFrame,
    audits: DataFrame,
    entities: DataFrame,
    cut_off: date,
    as_of: date,
    max_weeks_allowed: int = 52,
) -> DataFrame:
    """Train on findings due before ``cut_off`` and predict the probability of late closure for later ones.

    ``was_late`` is the actual outcome for findings due before ``as_of``. The model is a logistic
    regression. Findings with identical features and label are collapsed into one weighted row, so the
    training set doesn't grow with the number of findings. ``weeks_allowed`` is capped at
    ``max_weeks_allowed`` so that placeholder due dates don't dominate the fit.
    """
    examples = materialise(
        _build_labelled_examples(current_findings, audits, entities, max_weeks_allowed)
    )
    is_training = col("due_date") < cut_off
    training_df = examples.where(is_training).selectExpr(
        *FEATURES, "double(is_late) AS label"
    )
    return _fit_and_predict(
        materialise(collapse_duplicates(training_df)), examples.where(~is_training)
    ).select(
        "finding_id",
        when(col("due_date") < as_of, col("is_late")).alias("was_late"),
        "late_probability",
    )


def _build_labelled_examples(
    findings: DataFrame, audits: DataFrame, entities: DataFrame, max_weeks: int
) -> DataFrame:
    """Return one row per finding with a due date, including its features and ``is_late`` label."""
    audits = max_row_per_group(
        audits.select("audit_id", "entity_id", *AUDIT_FEATURES), ["audit_id"], []
    )
    entities = max_row_per_group(
        entities.select("entity_id", *ENTITY_FEATURES), ["entity_id"], []
    )
    enriched_audits = skew_aware_join(audits, entities, "entity_id", how="left")
    weeks_allowed = expr(
        f"least(greatest(datediff(due_date, opened_date) div 7, 0), {max_weeks:d})"
    )
    return (
        skew_aware_join(
            findings.where("due_date IS NOT NULL"),
            enriched_audits,
            "audit_id",
            how="left",
        )
        .withColumns(
            {"weeks_allowed": weeks_allowed, "log_weeks_allowed": log1p(weeks_allowed)}
        )
        .selectExpr(
            "finding_id",
            "due_date",
            *FEATURES,
            "closed_date IS NULL OR closed_date > due_date AS is_late",
        )
    )


def _fit_and_predict(training_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    n_late, n_total = training_df.agg(
        sum_or_zero(COPIES_COLUMN, col("label") == 1), sum_or_zero(COPIES_COLUMN)
    ).first()
    if n_late in (0, n_total):
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        return inference_df.withColumn(
            "late_probability", lit((n_late + 1) / (n_total + 2))
        )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(
            weightCol=COPIES_COLUMN, regParam=0.01, maxIter=30, tol=1e-4
        ),
    ]
    predictions = Pipeline(stages=stages).fit(training_df).transform(inference_df)
    return predictions.withColumn("late_probability", vector_to_array("probability")[1])
