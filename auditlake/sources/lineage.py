"""Row-level lineage: the source, batch id, load timestamp and row number of every bronze row."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, monotonically_increasing_id, when

from auditlake.sources.scratch import materialise

ROW_NUMBER = "_source_row_num"
LINEAGE_COLUMNS = ("_source_file", "_load_timestamp", "_batch_id", ROW_NUMBER)
SPLIT_COLUMNS = ("_path", "_split_start")
READ_ORDER = "_read_order"
MAX_BROADCAST_SPLITS = 1_000_000


@dataclass(frozen=True)
class Batch:
    """A load's batch id and UTC timestamp, as an ISO 8601 string without an offset."""

    batch_id: str
    load_timestamp: str

    @classmethod
    def new(
        cls, batch_id: str | None = None, load_timestamp: str | None = None
    ) -> Batch:
        """Create a batch, defaulting to a random id and the current time."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        return cls(batch_id or str(uuid4()), load_timestamp or now.isoformat())

    @classmethod
    def first(cls, load_date: date) -> Batch:
        """Return the initial batch for ``load_date``, the default for extracts stored without lineage."""
        return cls("batch-0001", f"{load_date.isoformat()}T00:00:00")


def add_lineage_columns(df: DataFrame, source: str, batch: Batch) -> DataFrame:
    """Add the source name, load timestamp and batch id to every row."""
    lineage_values = {
        "_source_file": source,
        "_load_timestamp": batch.load_timestamp,
        "_batch_id": batch.batch_id,
    }
    with_lineage = df.withColumns(
        {name: lit(value) for name, value in lineage_values.items()}
    )
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in with_lineage.columns]
    return with_lineage.select(
        *[f"`{name}`" for name in df.columns if name not in lineage_columns],
        *lineage_columns,
    )


def number_parquet_rows(scan_df: DataFrame) -> DataFrame:
    """Number the rows of a Parquet scan 1..N, ordered by file path and then position in the file.

    Parquet provides each row's index within its file, so only a running total of per-file counts is
    needed. Retried tasks assign the same numbers regardless of how the files are split.
    """
    df = scan_df.selectExpr(
        "*", "_metadata.file_path AS _path", f"_metadata.row_index AS {READ_ORDER}"
    )
    file_row_counts = df.groupBy("_path").count()
    offsets = materialise(
        file_row_counts.selectExpr(
            "_path", "sum(count) OVER (ORDER BY _path) - count AS _offset"
        )
    )
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    numbered = df.join(offsets, "_path").withColumn(
        ROW_NUMBER, col("_offset") + col(READ_ORDER) + 1
    )
    return numbered.drop("_path", "_offset", READ_ORDER)


def with_read_order(scan_df: DataFrame) -> DataFrame:
    """Add each row's file path, split offset and consecutive index within its partition to a file scan.

    Spark would otherwise recompute the file splits and their assignment to partitions on every pass,
    based on the executors alive at the time, so the scan is planned once here. Nothing is persisted:
    every pass and every task retry rereads the same splits and assigns the same indexes.
    """
    spark = scan_df.sparkSession
    df = scan_df.selectExpr(
        "*",
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split_start",
    )
    planned_jdf = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(planned_jdf, spark).withColumn(READ_ORDER, _partition_row_index())


def count_preceding_rows(condition: Column) -> Column:
    """Count earlier rows in the partition that match ``condition``. All rows must come from :func:`with_read_order`.

    A counter increments only when it is evaluated, so each branch counts the rows that take it. Unlike a
    window function, this needs no shuffle.
    """
    return when(condition, _partition_row_index()).otherwise(
        col(READ_ORDER) - _partition_row_index()
    )


def _partition_row_index() -> Column:
    # Mask off the upper bits, which hold the partition id.
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)
