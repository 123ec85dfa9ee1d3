"""Anomaly detection for the load log, based on the recent history of each site and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    reverse,
    shiftright,
    sort_array,
    struct,
    unix_micros,
    when,
)

from auditlake.operators.joins import union_all
from auditlake.operators.ordered import OrderedGroups

ANOMALY_FLAGS = ("is_late", "is_repeated", "is_empty", "is_unusual_size")
_MICROS_PER_SECOND = 1e6
# The timestamp format written by the loader. A plain cast would also accept a bare date, padding or an offset.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def detect_load_anomalies(
    load_log: DataFrame, window_size: int = 15, min_periods: int = 5
) -> DataFrame:
    """Return the loads that were late, repeated, empty or of an unusual size. Duplicate log rows count once.

    Loads are grouped by ``site_id`` (null is a valid key) and ``source``, and ordered by time, then batch id.
    The baseline is the rolling median of the previous ``window_size`` loads, so one outlier doesn't cause
    the next load to be flagged too; with fewer than ``min_periods`` values there is no baseline. A gap or
    size is flagged if it is below 0.5 or above 1.5 times the baseline. A load with an unparseable timestamp
    is excluded from all baselines and can only be flagged as empty.

    The loads of a high-volume site are split into slices, so they don't have to fit in a single task.
    """
    raw_timestamp = col("load_timestamp")
    parsed_timestamp = when(
        raw_timestamp.rlike(_TIMESTAMP_PATTERN),
        concat(raw_timestamp, lit("Z")).try_cast("timestamp"),
    )
    loads = load_log.select(
        "site_id",
        "batch_id",
        "source",
        "load_timestamp",
        "rows_received",
        "status",
        unix_micros(parsed_timestamp).alias("time"),
    )
    order_columns = ["time", "batch_id", "rows_received", "load_timestamp", "status"]
    ordered_loads = OrderedGroups.of(
        loads.where("time IS NOT NULL"), ["site_id", "source"], order_columns
    ).distinct()
    # Fetch one extra load, since the oldest gap in the window is measured from the load before it.
    timestamped_loads = ordered_loads.with_recent(
        "recent", window_size + 1, "time", "rows_received"
    ).rows()
    timestamped_loads = timestamped_loads.withColumn("times", reverse("recent.time"))
    gaps = expr(
        "transform(slice(times, 2, size(times)), (earlier, i) -> times[i] - earlier)"
    )
    sizes = F.slice(reverse("recent.rows_received"), 1, window_size)
    timestamped_loads = timestamped_loads.select(
        *loads.columns,
        (col("time") - get("times", 0)).alias("gap"),
        inline(
            array(
                struct(sort_array(gaps).alias("gaps"), sort_array(sizes).alias("sizes"))
            )
        ),
    )
    empty_loads_without_timestamp = loads.where(
        "time IS NULL AND rows_received = 0"
    ).distinct()

    gap = _to_decimal(col("gap"))
    size = _to_decimal(col("rows_received"))
    twice_median_gap = _twice_median("gaps", min_periods)
    twice_median_size = _twice_median("sizes", min_periods)
    flags = (
        4 * gap > 3 * twice_median_gap,
        4 * gap < twice_median_gap,
        size == 0,
        (size != 0)
        & ((4 * size < twice_median_size) | (4 * size > 3 * twice_median_size)),
    )
    loads_with_flags = union_all(
        [timestamped_loads, empty_loads_without_timestamp], fill_missing=True
    ).select(
        *loads.drop("status", "time").columns,
        (col("gap") / _MICROS_PER_SECOND).alias("gap_seconds"),
        (twice_median_gap.cast("double") / (2 * _MICROS_PER_SECOND)).alias(
            "usual_gap_seconds"
        ),
        (twice_median_size.cast("double") / 2).alias("usual_rows"),
        *[
            coalesce(flag, lit(False)).alias(name)
            for name, flag in zip(ANOMALY_FLAGS, flags)
        ],
    )
    return loads_with_flags.where(" OR ".join(ANOMALY_FLAGS))


def _twice_median(sorted_column: str, min_periods: int) -> Column:
    """Return twice the median of a sorted array. Doubling keeps it an integer, so comparisons are exact."""
    count = F.size(sorted_column)
    lower, upper = (
        _to_decimal(get(sorted_column, shiftright(position, 1)))
        for position in (count - 1, count)
    )
    return when(count >= min_periods, lower + upper)


def _to_decimal(column: Column) -> Column:
    return column.cast("decimal(20,0)")
