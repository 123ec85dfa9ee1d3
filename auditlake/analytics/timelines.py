"""Time-series analysis of risk scores.

``assessments`` are weighted by ``copies``, as returned by ``Register.assessments``. They are
aggregated to daily rows before any window function, so a window partition's size is bounded by the
number of days rather than by an entity's assessment volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    unix_date,
)

from auditlake.functions.dates import CURRENT, in_period
from auditlake.functions.scores import ScoreSum, is_high_score
from auditlake.operators.copies import COPIES_COLUMN
from auditlake.operators.joins import join_as_of
from auditlake.plans.silver import filter_not_null
from auditlake.sources.scratch import materialise

_ENTITY_RISK_KEY = ("entity_id", "risk_id")


def compute_rolling_score(
    assessments: DataFrame, days: int = CURRENT.oldest
) -> DataFrame:
    """Compute each entity's rolling score count, mean and max over each assessment date and the prior ``days`` days."""
    daily_sum = ScoreSum("day")
    period_sum = ScoreSum("period")
    rolling_window = (
        Window.partitionBy("entity_id").orderBy("day_number").rangeBetween(-days, 0)
    )
    return (
        filter_not_null(assessments, ["entity_id", "risk_score", "assessment_date"])
        .groupBy("entity_id", "assessment_date")
        .agg(
            F.sum(COPIES_COLUMN).alias("day_assessments"),
            F.max("risk_score").alias("day_max"),
            *daily_sum.add_up(COPIES_COLUMN),
        )
        .withColumn("day_number", unix_date("assessment_date"))
        .withColumns(
            {
                "period_assessments": F.sum("day_assessments").over(rolling_window),
                "period_max": F.max("day_max").over(rolling_window),
                period_sum.units: F.sum(daily_sum.units).over(rolling_window),
                period_sum.count: F.sum(daily_sum.count).over(rolling_window),
            }
        )
        .select(
            "entity_id",
            "assessment_date",
            "day_assessments",
            "period_assessments",
            period_sum.mean().alias("period_mean"),
            "period_max",
        )
    )


def build_current_register(assessments: DataFrame, as_of: date) -> DataFrame:
    """Return the latest and previous scores per entity and risk, with high-risk and staleness flags."""
    risk_window = Window.partitionBy(*_ENTITY_RISK_KEY)
    latest_first_window = risk_window.orderBy(desc("assessment_date"))
    return (
        _get_daily_max_scores(assessments.where(col("assessment_date") <= as_of))
        .select(
            *_ENTITY_RISK_KEY,
            count("*").over(risk_window).alias("assessed_days"),
            col("assessment_date").alias("latest_date"),
            col("risk_score").alias("latest_score"),
            lead("assessment_date").over(latest_first_window).alias("previous_date"),
            lead("risk_score").over(latest_first_window).alias("previous_score"),
            is_high_score().alias("is_high"),
            (~in_period("assessment_date", as_of, CURRENT)).alias("is_stale"),
            row_number().over(latest_first_window).alias("recency"),
        )
        .where("recency = 1")
        .drop("recency")
    )


def find_high_risk_periods(assessments: DataFrame) -> DataFrame:
    """Find runs of consecutive high-score assessment days (gaps and islands) and the date each cleared."""
    date_window = Window.partitionBy(*_ENTITY_RISK_KEY).orderBy("assessment_date")
    return (
        _get_daily_max_scores(assessments)
        .withColumn("calm_days_so_far", count_if(~is_high_score()).over(date_window))
        .withColumn("next_day", lead("assessment_date").over(date_window))
        .where(is_high_score())
        .groupBy(*_ENTITY_RISK_KEY, "calm_days_so_far")
        .agg(
            F.min("assessment_date").alias("spell_start"),
            F.max("assessment_date").alias("last_high_date"),
            count("*").alias("high_days"),
            F.max("risk_score").alias("peak_score"),
            max_by("next_day", "assessment_date").alias("cleared_date"),
        )
        .drop("calm_days_so_far")
    )


def compare_finding_and_audit_scores(assessments: DataFrame) -> DataFrame:
    """As-of join each finding's score to the latest audit-level score for the same entity and risk.

    ``newly_high`` flags rows where the finding score is high but the audit score was not.
    """
    finding_scores = materialise(_get_daily_max_scores(assessments, "finding_id"))
    audit_scores = _get_daily_max_scores(assessments.where("finding_id IS NULL"))
    joined = join_as_of(
        finding_scores.withColumnRenamed("risk_score", "finding_score"),
        audit_scores.toDF(*_ENTITY_RISK_KEY, "audit_date", "audit_score"),
        _ENTITY_RISK_KEY,
        "assessment_date",
        "audit_date",
    )
    newly_high = is_high_score("finding_score") & ~is_high_score("audit_score")
    return joined.withColumn("newly_high", coalesce(newly_high, lit(False)))


def _get_daily_max_scores(assessments: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the maximum ``risk_score`` per entity, risk, day and ``extra_keys``, skipping null keys and scores."""
    keys = [*extra_keys, *_ENTITY_RISK_KEY, "assessment_date"]
    scored = filter_not_null(assessments, [*keys, "risk_score"])
    return scored.groupBy(*keys).agg(F.max("risk_score").alias("risk_score"))
