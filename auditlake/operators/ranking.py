"""Ranking, top-N and median operators that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull, row_number, struct

from auditlake.functions.columns import ColumnOrName
from auditlake.operators.copies import COPIES_COLUMN, collapse_duplicates
from auditlake.operators.joins import skew_aware_join
from auditlake.operators.ordered import OrderedGroups
from auditlake.sources.scratch import materialise


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's maximum row by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. This runs as an aggregation, so each task shuffles only one row per key.
    ``extra_aggs`` are additional aggregates computed over each group.
    """
    sort_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*keys, *order_by)],
    ]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*sort_cols)).alias("_row"), *extra_aggs
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped.select(*output_cols, *grouped.columns[len(keys) + 1 :])


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``output_col``.

    With ``ties``, tied rows share a rank and are all kept. For limits up to 1,000, Spark applies
    the limit in each task before the shuffle.
    """
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    top_rows = df.withColumn(output_col, rank).where(col(output_col) <= limit)
    return top_rows.withColumn(output_col, col(output_col).cast("long"))


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a global ascending rank, starting at 1. Ties share a rank, leaving gaps, and nulls rank last.

    Only distinct values are sorted, so any number of rows can be tied.
    """
    counts = (
        df.groupBy(value_col)
        .agg(count("*").alias("_tied"))
        .withColumn("_last", isnull(value_col))
    )
    counts = (
        OrderedGroups.of(counts, [], ["_last", value_col])
        .with_running_total("_upto", "_tied")
        .rows()
    )
    ranks = counts.select(value_col, expr("_upto - _tied + 1").alias(output_col))
    return skew_aware_join(df, ranks, value_col, how="left", match_nulls=True)


def median_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median of a non-null column, weighted by ``copies`` if present.

    The middle values are located with cumulative counts, so no task holds all of a group's values.
    """
    counts = materialise(collapse_duplicates(df, *keys, value_col))
    cumulative = (
        OrderedGroups.of(counts, keys, [value_col])
        .with_running_total("_upto", COPIES_COLUMN)
        .rows()
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum(COPIES_COLUMN).alias("_size"))
    return (
        skew_aware_join(cumulative, group_sizes, *keys, match_nulls=True)
        .where(f"2 * _upto >= _size AND 2 * (_upto - {COPIES_COLUMN}) <= _size")
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
