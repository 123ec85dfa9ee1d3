"""Entity risk segmentation and forecasting. Rows of ``assessments`` are weighted by ``copies``."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
)

from auditlake.functions.columns import sum_or_zero
from auditlake.functions.dates import TWELVE_MONTHS_AGO, Period, in_period
from auditlake.functions.scores import (
    UNITS_PER_POINT,
    ScoreSum,
    is_high_score,
    is_valid_score,
    to_score_units,
)
from auditlake.learning.clustering import assign_clusters
from auditlake.operators.copies import COPIES_COLUMN
from auditlake.sources.scratch import materialise

SEGMENT_FEATURES = ("mean_score", "score_range", "high_share")


def segment_entities_by_risk(
    assessments: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster entities with k-means on their mean score, score range and share of high scores.

    The features are standardised first. Segments are numbered from 1 by ascending mean score.
    """
    score_sum = ScoreSum("scores")
    range_units = to_score_units(F.max("risk_score")) - to_score_units(
        F.min("risk_score")
    )
    profiles = materialise(
        assessments.where(isnotnull("entity_id") & is_valid_score())
        .groupBy("entity_id")
        .agg(
            *score_sum.add_up(COPIES_COLUMN),
            (range_units.cast("double") / UNITS_PER_POINT).alias("score_range"),
            (sum_or_zero(COPIES_COLUMN, is_high_score()) / F.sum(COPIES_COLUMN)).alias(
                "high_share"
            ),
        )
        .withColumn("mean_score", score_sum.mean())
        .select("entity_id", *SEGMENT_FEATURES)
    )
    feature_stages = [
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
    ]
    k_means = KMeans(k=num_segments, seed=seed, tol=0.01)
    clustered_df = assign_clusters(profiles, SEGMENT_FEATURES, feature_stages, k_means)
    cluster_means = dict(clustered_df.groupBy("cluster").avg("mean_score").collect())
    sorted_clusters = lit(sorted(cluster_means, key=cluster_means.get))
    segment = array_position(sorted_clusters, col("cluster"))
    return clustered_df.select(*profiles.columns, segment.alias("segment"))


def forecast_scores(
    assessments: DataFrame, as_of: date, horizon_days: int = 90, min_days: int = 3
) -> DataFrame:
    """Fit a least-squares score trend per entity and evaluate it on ``as_of`` and ``horizon_days`` later.

    The fit uses the 450 days up to ``as_of`` and requires assessments on at least ``min_days`` distinct
    days. It is computed in closed form from five exact sums, so no entity's rows are collected.
    """
    score_sum = ScoreSum("scores")
    n = f"CAST({score_sum.count} AS decimal(20,0))"
    y = score_sum.units
    in_lookback = in_period(
        "assessment_date", as_of, Period(TWELVE_MONTHS_AGO.oldest, 0)
    )
    slope = (
        _centred_sum_of_products("xy", "x", y, n)
        / _centred_sum_of_products("xx", "x", "x", n)
        / UNITS_PER_POINT
    )
    intercept = score_sum.mean() - slope * expr(f"double(x) / {score_sum.count}")
    return (
        assessments.where(
            isnotnull("entity_id") & isnotnull("risk_score") & in_lookback
        )
        .groupBy("entity_id", datediff("assessment_date", lit(as_of)).alias("day"))
        .agg(*score_sum.add_up(COPIES_COLUMN))
        .groupBy("entity_id")
        .agg(
            count("*").alias("days"),
            *score_sum.merge(),
            expr(f"sum(day * {n}) AS x"),
            expr(f"sum(day * day * {n}) AS xx"),
            expr(f"sum(day * {y}) AS xy"),
        )
        .where(col("days") >= min_days)
        .select(
            "entity_id",
            col(score_sum.count).alias("assessments"),
            intercept.alias("fitted_score"),
            (intercept + slope * horizon_days).alias("forecast_score"),
        )
    )


def _centred_sum_of_products(sum_ab: str, sum_a: str, sum_b: str, n: str) -> Column:
    """Compute ``sum_ab - sum_a * sum_b / n`` from exact sums over n rows, avoiding intermediate overflow.

    Both variables are shifted by their integer-rounded means in exact arithmetic. Only the small
    remainder is computed in floating point.
    """
    shift_a, shift_b = (
        f"CAST(rint(double({total}) / {n}) AS decimal(30,0))"
        for total in (sum_a, sum_b)
    )
    remainder_a = f"({sum_a} - {shift_a} * {n})"
    remainder_b = f"({sum_b} - {shift_b} * {n})"
    shifted_sum = f"{sum_ab} - {shift_a} * {sum_b} - {remainder_a} * {shift_b}"
    return expr(
        f"double({shifted_sum}) - double({remainder_a}) * double({remainder_b}) / {n}"
    )
