"""Entry points that fit and apply each model to a register folder."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from auditlake.learning import entities, lateness, severity, suggestions, themes
from auditlake.plans.register import YEAR_END, Register
from auditlake.quality.master_data import get_latest_values, get_latest_versions

# The six months up to the reporting date are held out from training for evaluation.
HOLDOUT_PERIOD = timedelta(days=183)


def late_closure_prediction(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Predict the probability of late closure for findings that are recently due or not yet due."""
    register = Register.from_bronze(spark, folder, as_of)
    findings = get_latest_values(
        register.findings,
        "audit_id",
        "finding_severity",
        "opened_date",
        "due_date",
        "closed_date",
    )
    return lateness.predict_late_closure(
        findings, register.audits, register.entities, as_of - HOLDOUT_PERIOD, as_of
    )


def severity_suggestion(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Suggest a severity from the text of recent findings and findings of unknown severity."""
    findings = get_latest_versions(Register.from_bronze(spark, folder, as_of).findings)
    return severity.suggest_severity(findings, as_of - HOLDOUT_PERIOD)


def entity_risk_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster entities into five risk segments by mean score, score range and share of high scores."""
    return entities.segment_entities_by_risk(
        Register.from_bronze(spark, folder).assessments
    )


def entity_score_forecast(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Fit a linear trend to each entity's risk scores and forecast 90 days ahead."""
    return entities.forecast_scores(
        Register.from_bronze(spark, folder).assessments, as_of
    )


def unassessed_risk_suggestions(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Suggest five risks for each entity's next audit, based on assessments of similar entities."""
    return suggestions.suggest_risks(
        Register.from_bronze(spark, folder).assessments, as_of - HOLDOUT_PERIOD
    )


def finding_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each finding a subject and a recurring control theme."""
    return themes.assign_finding_themes(
        get_latest_versions(Register.from_bronze(spark, folder).findings)
    )
