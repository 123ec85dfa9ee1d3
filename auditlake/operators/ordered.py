"""Window operations that scale to groups of any size.

A Spark window processes each group in a single task. Here, large groups are first range-partitioned
into slices using sampled bounds. Each slice is windowed independently, and one summary row per slice
carries state across slice boundaries. Sampling affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    from_json,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from auditlake.functions.columns import ColumnOrName
from auditlake.operators.joins import skew_aware_join

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
# Caps the size of the sample, the range bounds and the broadcast summaries.
MAX_SLICES = 16_384

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order`` within each group.

    ``order`` must be unique within each group when a window operation is applied. The input is
    read several times, so materialise it first if it is expensive to compute.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Whether a row's group was split into slices, or None if no group was.
    is_cut: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Sample ``df`` and split its large groups into slices. With no keys, all rows form one group."""
        group_hash = f"xxhash64({', '.join(['0', *keys])})"
        with_sort_key = df.withColumn(
            "_place", struct(expr(f"{group_hash} AS _group"), *order)
        )
        bounds = _sample_range_bounds(with_sort_key)
        is_split, slice_id = None, lit(0)
        if bounds.groups:
            is_split = expr(
                f"{group_hash} IN ({', '.join(map(str, set(bounds.groups)))})"
            )
            slice_id = when(is_split, _search_range_bounds(bounds)).otherwise(0)
        return cls(
            with_sort_key.withColumn(_SLICE_COLUMN, slice_id).drop("_place"),
            tuple(keys),
            tuple(order),
            is_split,
        )

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame, including any columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def distinct(self) -> OrderedGroups:
        """Drop duplicate rows."""
        return replace(self, sliced=self.sliced.distinct())

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows. Subsequent operations see only those matching ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, name: str, *columns: ColumnOrName) -> OrderedGroups:
        """Add a struct of the previous row's columns, null on a group's first row."""
        return self._with_neighbour(name, struct(*columns), -1)

    def with_next(self, name: str, *columns: ColumnOrName) -> OrderedGroups:
        """Add a struct of the next row's columns, null on a group's last row."""
        return self._with_neighbour(name, struct(*columns), 1)

    def with_recent(
        self, name: str, count: int, *columns: ColumnOrName
    ) -> OrderedGroups:
        """Add an array of structs holding the columns of up to ``count`` preceding rows, oldest first."""

        def take_last(values: Column) -> Column:
            return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)

        value = struct(*columns)
        df = self.sliced.withColumn(
            name, collect_list(value).over(self._within_slice().rowsBetween(-count, -1))
        )
        if self.is_cut is not None:
            descending_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
                *map(desc, self.order)
            )
            ranked = self.sliced.where(self.is_cut).withColumn(
                "_from_end", row_number().over(descending_window)
            )
            slice_tail = sort_array(
                collect_list(struct("_from_end", value.alias("value"))), asc=False
            )["value"]
            # Slices are never empty, so looking back `count` slices always covers enough rows.
            preceding_tails = flatten(
                collect_list("_summary").over(
                    self._across_slices().rowsBetween(-count, -1)
                )
            )
            df = replace(self, sliced=ranked.where(col("_from_end") <= count))._carry(
                df, slice_tail, take_last(preceding_tails)
            )
            df = df.withColumn(
                name, coalesce(take_last(concat("_carried", name)), name)
            )
        return replace(self, sliced=df.drop("_carried"))

    def with_position(self, name: str) -> OrderedGroups:
        """Add each row's 1-based row number within its group."""
        return self.with_running_total(name, lit(1))

    def with_running_total(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the cumulative sum of a non-null ``value`` within each group, including the current row."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.sliced.withColumn(name, F.sum(value).over(running_window))
        if self.is_cut is not None:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._carry(df, F.sum(value), F.sum("_summary").over(preceding_slices))
            df = df.withColumn(name, col(name) + coalesce("_carried", lit(0)))
        return replace(self, sliced=df.drop("_carried"))

    def _with_neighbour(self, name: str, value: Column, offset: int) -> OrderedGroups:
        df = self.sliced.withColumn(
            name, lead(value, offset).over(self._within_slice())
        )
        if self.is_cut is not None:
            boundary_value = (min_by if offset > 0 else max_by)(
                value, struct(*self.order)
            )
            adjacent_summary = lead("_summary", offset).over(self._across_slices())
            df = self._carry(df, boundary_value, adjacent_summary)
            df = df.withColumn(name, coalesce(name, "_carried"))
        return replace(self, sliced=df.drop("_carried"))

    def _carry(self, df: DataFrame, summary: Column, carry_expr: Column) -> DataFrame:
        """Summarise each slice of the split groups, and join ``carry_expr`` over those summaries to ``df``."""
        carry_df = (
            self.sliced.where(self.is_cut)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(summary.alias("_summary"))
            .select(*self.keys, _SLICE_COLUMN, carry_expr.alias("_carried"))
        )
        # Safe to broadcast: there are at most two slices per range bound.
        carry_df = broadcast(carry_df)
        return skew_aware_join(
            df, carry_df, *self.keys, _SLICE_COLUMN, how="left", match_nulls=True
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)


class _RangeBounds(NamedTuple):
    """The slice boundaries as a sorted array, and the hash of the group each one belongs to.

    The array is a constant, so slice assignment is deterministic across task retries.
    """

    places: Column
    groups: list[int]


def _sample_range_bounds(df: DataFrame) -> _RangeBounds:
    """Pick evenly spaced bounds from a sorted sample, wherever one group spans the whole preceding interval."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES) * SAMPLES_PER_SLICE
    )
    sample = df.select("_place").sample(
        sample_size / max(df.count(), sample_size), seed=0
    )

    step = SAMPLES_PER_SLICE
    is_boundary = (
        f"index % {step} = 0 AND get(sample, index - {step})._group = place._group"
    )
    bounds_df = sample.agg(sort_array(collect_list("_place")).alias("sample"))
    bounds_df = bounds_df.selectExpr(
        f"filter(sample, (place, index) -> {is_boundary}) AS cuts"
    )
    bounds_json, group_hashes = bounds_df.selectExpr(
        "to_json(cuts)", "cuts._group"
    ).first()
    # JSON serialisation truncates timestamps, which can reorder the bounds, so sort them again.
    return _RangeBounds(
        sort_array(from_json(lit(bounds_json), bounds_df.schema["cuts"].dataType)),
        group_hashes,
    )


def _search_range_bounds(bounds: _RangeBounds) -> Column:
    """Count the bounds less than or equal to a row's sort key, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        candidate = index + step
        return when(
            try_element_at(bounds.places, candidate) <= col("_place"), candidate
        ).otherwise(index)

    steps = [2**power for power in reversed(range(len(bounds.groups).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
