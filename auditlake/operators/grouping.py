"""High-cardinality aggregations, where there are nearly as many groups as rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, desc

from auditlake.sources.files import (
    estimate_input_bytes,
    read_input_column,
    estimate_input_rows,
)

#: Target compressed input bytes per task.
BYTES_PER_TASK = 2**24
#: Target input rows per task, regardless of compression ratio.
ROWS_PER_TASK = 2**18
#: Cap on the estimated task count, unless the session has more shuffle partitions.
MAX_TASKS = 2**15
#: Rows sampled per task's worth of input to detect hot keys.
SAMPLES_PER_TASK = 2**8
#: Maximum number of hot keys inlined in a query plan.
MAX_HOT_KEYS = 2**12


def group_by_high_cardinality(
    df: DataFrame, *keys: str, dealt_by: Sequence[str] = ()
) -> GroupedData:
    """Group by high-cardinality keys, sizing the shuffle from the input files' byte and row counts.

    Partial aggregation saves little on such keys, and forces the task with a hot join key to hold all its
    groups. Mostly null sums also compress so well that adaptive execution, which sizes partitions by shuffle
    bytes, assigns millions of them to one task. The raw rows are therefore repartitioned first. A large group
    is then streamed through one task in constant memory.

    Set ``dealt_by`` to partition by a subset of the keys, so a later join on them can reuse the partitioning.
    """
    return df.repartition(estimate_task_count(df), *(dealt_by or keys)).groupBy(*keys)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from the input files' bytes and rows, defaulting to the shuffle partition count."""
    spark = df.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if input_bytes := estimate_input_bytes(df):
        required_tasks = ceil(
            max(input_bytes / BYTES_PER_TASK, estimate_input_rows(df) / ROWS_PER_TASK)
        )
        num_tasks = max(
            min(required_tasks, max(num_tasks, MAX_TASKS)),
            spark.sparkContext.defaultParallelism,
        )
    return num_tasks


def detect_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys that each fill at least a quarter of a task, estimated by sampling the input files.

    ``df`` itself is not evaluated, so the result is only a load-balancing heuristic.
    """
    sample = read_input_column(df, key).sample(
        min(SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0), seed=0
    )
    hot_keys = (
        sample.dropna().groupBy(key).count().where(col("count") * 4 >= SAMPLES_PER_TASK)
    )
    return [row[key] for row in hot_keys.orderBy(desc("count"), key).take(MAX_HOT_KEYS)]
