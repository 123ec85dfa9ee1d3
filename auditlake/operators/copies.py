"""Represent duplicate rows as a single row weighted by a count.

The register does not enforce unique keys, and duplicates multiply through joins. A million duplicates on
each side of a join produce a trillion rows, or just one weighted row whose ``copies`` is a trillion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from auditlake.operators.grouping import (
    detect_hot_keys,
    group_by_high_cardinality,
    estimate_task_count,
)
from auditlake.operators.joins import with_join_hint, skew_aware_join

COPIES_COLUMN = "copies"
#: Maximum number of duplicates of one row that a task expands at a time.
EXPAND_CHUNK_SIZE = 10_000
#: Average number of salt buckets per task for a hot key. With fewer, hashing distributes them unevenly.
PARTITIONS_PER_TASK = 16


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight: its ``copies`` value, or 1 if the DataFrame has no such column."""
    return col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else lit(1)


def collapse_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Group by the given columns (all by default) and sum the row weights into ``copies``."""
    keys = columns or [name for name in df.columns if name != COPIES_COLUMN]
    return df.groupBy(*keys).agg(F.sum(row_weight(df)).alias(COPIES_COLUMN))


def collapse_duplicates_partitioned(
    df: DataFrame, *columns: str, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`collapse_duplicates`, but bounds the rows per task for large, mostly distinct tables."""
    return group_by_high_cardinality(df, *columns, dealt_by=dealt_by).agg(
        F.sum(row_weight(df)).alias(COPIES_COLUMN)
    )


def join_weighted(
    left: DataFrame, collapsed: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to the output of :func:`collapse_duplicates`, multiplying ``copies``."""
    return _multiply_weights(
        left,
        skew_aware_join(
            left, collapsed.withColumnRenamed(COPIES_COLUMN, "_pairs"), *keys, how=how
        ),
    )


def join_weighted_partitioned(
    left: DataFrame, collapsed: DataFrame, key: str
) -> DataFrame:
    """Run a salted inner :func:`join_weighted` for large tables, bounding the rows each task hashes and emits.

    Adaptive execution sizes and splits join tasks by compressed bytes, which leaves millions of rows in each.
    A task then buffers them all if a wide shuffle follows. Here, hot keys are salted across all tasks, and their
    few ``collapsed`` rows are replicated per salt. Identical rows get the same salt, so collapse them first.
    """
    num_partitions = max(estimate_task_count(left), estimate_task_count(collapsed))
    num_salts = when(
        col(key).isin(detect_hot_keys(left, key)), num_partitions * PARTITIONS_PER_TASK
    ).otherwise(1)
    # A non-nullable salt stops Spark from recomputing it in an inferred null filter.
    salted = left.withColumn(
        "_share", zeroifnull(pmod(F.hash(*left.columns), num_salts))
    )
    replicated = collapsed.withColumn(
        "_share", explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = [key, "_share"]
    lookup = with_join_hint(
        replicated.withColumnRenamed(COPIES_COLUMN, "_pairs").repartition(
            num_partitions, *join_keys
        )
    )
    joined = salted.repartition(num_partitions, *join_keys).join(lookup, join_keys)
    return _multiply_weights(
        left, joined.select(*left.columns, *lookup.drop(*join_keys).columns)
    )


def _multiply_weights(left: DataFrame, joined: DataFrame) -> DataFrame:
    weight = row_weight(left) * coalesce("_pairs", lit(1))
    return (
        joined.withColumn("_pairs", weight)
        .drop(COPIES_COLUMN)
        .withColumnRenamed("_pairs", COPIES_COLUMN)
    )


def expand_duplicates(collapsed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, distributing full chunks of heavily duplicated rows across all tasks."""
    chunks = collapsed.where(col(COPIES_COLUMN) >= EXPAND_CHUNK_SIZE)
    chunks = chunks.withColumn(
        COPIES_COLUMN,
        expr(f"explode(sequence(1, {COPIES_COLUMN} DIV {EXPAND_CHUNK_SIZE}))"),
    )
    num_partitions = int(
        collapsed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = chunks.repartition(num_partitions, *chunks.columns).withColumn(
        COPIES_COLUMN, lit(EXPAND_CHUNK_SIZE)
    )
    bounded = collapsed.withColumn(
        COPIES_COLUMN, col(COPIES_COLUMN) % EXPAND_CHUNK_SIZE
    ).union(repartitioned)
    return bounded.withColumn(
        COPIES_COLUMN, expr(f"explode(array_repeat(0, int({COPIES_COLUMN})))")
    ).drop(COPIES_COLUMN)
