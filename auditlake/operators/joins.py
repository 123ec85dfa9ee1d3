"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    get,
    getbit,
    last,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

#: Maximum number of 64-bit cells in a key filter bitmap (8 MiB).
MAX_FILTER_CELLS = 2**20
#: Maximum row count of a lookup table to broadcast through the driver.
MAX_BROADCAST_ROWS = 2**14


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    *keys: str,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join in which adaptive execution can split hot keys.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A plain join to a side that was just grouped by the key
    reuses that side's partitioning, so the hot key ends up in a single task. Null-safe equality
    uses different partitioning expressions, so both sides are reshuffled, unless they come
    directly from another such join on the same keys. A side below Spark's broadcast threshold is
    still broadcast as usual.

    Null keys never match unless ``match_nulls`` is set. The left columns come first, in their original order.
    """
    if not match_nulls:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        right = right.where(keys_not_null)
        if how in ("inner", "semi"):
            left = left.where(keys_not_null)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_join_hint(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Mark the narrow side of a join as the hash build side, so the other side is streamed without sorting.

    Uses a broadcast join only if ``row_count`` is given and small, and a shuffle hash join otherwise.
    Without a hint, Spark decides by compressed size and can broadcast millions of rows.
    """
    is_small = row_count is not None and row_count <= MAX_BROADCAST_ROWS
    return df.hint("broadcast" if is_small else "shuffle_hash")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose keys appear in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Use before a selective join on wide rows. The keys are hashed into a size-capped, single-hash Bloom
    filter, whose false positive rate grows beyond a few million keys. ``keys_df`` is read twice.
    """
    return df.where(build_key_filter(keys_df, *keys))


def build_key_filter(keys_df: DataFrame, *keys: str) -> Column:
    """Build the predicate for :func:`prefilter_by_keys`. It is never null and has no false negatives."""
    num_cells = min(keys_df.count() // 2 + 1, MAX_FILTER_CELLS)
    key_hash = xxhash64(*keys)
    cell_index = pmod(shiftright(key_hash, 6), lit(num_cells))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_masks = keys_df.select(
        cell_index, call_function("shiftleft", lit(1).cast("long"), bit_index)
    )
    bitmap = (
        keys_df.sparkSession.range(num_cells, numPartitions=1)
        .selectExpr("id AS cell", "0L AS bits")
        .union(bit_masks)
        .groupBy("cell")
        .agg(bit_or("bits").alias("bits"))
        .agg(sort_array(collect_list(struct("cell", "bits")))["bits"])
    )
    return getbit(get(bitmap.scalar(), cell_index.cast("int")), bit_index) == 1


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_column: str,
    history_date_column: str,
) -> DataFrame:
    """Left join each row to the latest ``history`` row for its key dated on or before ``date_column``.

    ``history`` must be unique by key and date. Matching runs on distinct dates, so each key's window
    has at most one row per calendar day, and no candidate pairs are generated.
    """
    value_columns = [name for name in history.columns if name not in keys]
    versions = history.select(
        *keys,
        col(history_date_column).alias(date_column),
        struct(*value_columns).alias("_known"),
    )
    timeline = (
        union_all([versions, df.select(*keys, date_column)], fill_missing=True)
        .groupBy(*keys, date_column)
        .agg(F.max("_known").alias("_known"))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = timeline.withColumn(
        "_known", last("_known", ignorenulls=True).over(running_window)
    )
    matches = matches.where("_known IS NOT NULL").select(*keys, date_column, "_known.*")
    return skew_aware_join(df, matches, *keys, date_column, how="left")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
