"""Score calibration and drift. ``risks`` holds the audit- and finding-level assessments as recorded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, floor, least, lit, ln

from auditlake.functions.columns import sum_or_zero
from auditlake.functions.dates import CURRENT, TWELVE_MONTHS_AGO, in_period
from auditlake.functions.scores import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    ScoreSum,
    is_high_score,
    is_valid_score,
)
from auditlake.operators.copies import COPIES_COLUMN, collapse_duplicates
from auditlake.operators.joins import skew_aware_join
from auditlake.operators.ranking import median_per_group
from auditlake.sources.scratch import materialise

# Scores are banded by their integer part; the maximum score is included in the band below it.
SCORE_BANDS = range(LOWEST_SCORE, HIGHEST_SCORE)


def summarise_rating_calibration(risks: DataFrame) -> DataFrame:
    """Compute score statistics per assessment level and qualitative rating. The median is exact."""
    group_cols = ("assessment_level", "risk_rating")
    score_sum = ScoreSum("scores")
    score_counts = materialise(
        collapse_duplicates(
            risks.where("risk_score IS NOT NULL"), *group_cols, "risk_score"
        )
    )
    stats = score_counts.groupBy(*group_cols).agg(
        F.sum(COPIES_COLUMN).alias("assessments"),
        *score_sum.add_up(COPIES_COLUMN),
        (sum_or_zero(COPIES_COLUMN, is_high_score()) / F.sum(COPIES_COLUMN)).alias(
            "high_share"
        ),
        sum_or_zero(COPIES_COLUMN, ~is_valid_score()).alias("out_of_range"),
    )
    return (
        skew_aware_join(
            stats,
            median_per_group(score_counts, group_cols, "risk_score", "median_score"),
            *group_cols,
            match_nulls=True,
        )
        .withColumn("mean_score", score_sum.mean())
        .select(
            *group_cols,
            "assessments",
            "mean_score",
            "median_score",
            "high_share",
            "out_of_range",
        )
    )


def compute_distribution_drift(risks: DataFrame, as_of: date) -> DataFrame:
    """Compute each category's population stability index (PSI) between current and year-ago scores.

    Add-one (Laplace) smoothing gives empty bands a non-zero share.
    """
    periods = {"current": CURRENT, "past": TWELVE_MONTHS_AGO}

    def smoothed_share(period_name: str, band: int) -> Column:
        band_count_expr = f"count_if(is_{period_name} AND band = {band})"
        return expr(
            f"({band_count_expr} + 1) / (count_if(is_{period_name}) + {len(SCORE_BANDS)})"
        )

    band_shares = [
        (smoothed_share("current", band), smoothed_share("past", band))
        for band in SCORE_BANDS
    ]
    period_flags = {
        f"is_{name}": in_period("assessment_date", as_of, period)
        for name, period in periods.items()
    }
    return (
        risks.where(is_valid_score())
        .withColumns(
            {**period_flags, "band": least(floor("risk_score"), lit(SCORE_BANDS[-1]))}
        )
        .groupBy("risk_category")
        .agg(
            *[count_if(f"is_{name}").alias(f"{name}_rows") for name in periods],
            sum(
                (current - past) * ln(current / past) for current, past in band_shares
            ).alias("stability_index"),
        )
        .where("current_rows + past_rows > 0")
    )
