"""K-means clustering with a fallback for inputs with fewer than two distinct points."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

ROWS_PER_TASK = 100_000


def assign_clusters(
    df: DataFrame,
    input_cols: Sequence[str],
    feature_stages: Sequence[Estimator | Transformer],
    k_means: KMeans,
) -> DataFrame:
    """Add a zero-based ``cluster`` column. ``feature_stages`` must build ``features`` from ``input_cols``.

    The result is deterministic regardless of input partitioning and row order.
    """
    input_hash = xxhash64(*input_cols)
    row_count, has_distinct_points = df.agg(
        count("*"), F.min(input_hash) != F.max(input_hash)
    ).first()
    # Spark's k-means fails with fewer than two distinct points.
    if not has_distinct_points:
        return df.withColumn("cluster", lit(0))
    # Seeded initialisation picks centroids by row position, so partition and sort deterministically.
    row_hash = xxhash64(*df.columns)
    training_df = df.repartition(
        ceil(row_count / ROWS_PER_TASK), row_hash
    ).sortWithinPartitions(row_hash)
    model = Pipeline(stages=[*feature_stages, k_means]).fit(training_df)
    return model.transform(df).select(*df.columns, col("prediction").alias("cluster"))
