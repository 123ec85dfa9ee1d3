"""Helpers for building document keys and materializing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from auditlake.llm.expressions import text_or_empty
from auditlake.sources.files import scan_parquet
from auditlake.sources.scratch import create_scratch_folder

#: Names of the columns returned by :func:`document_key`.
DOCUMENT_KEY_COLUMNS = ("doc", "variant")
MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return a non-null composite key: ``doc`` (the id, with nulls sorting last) and ``variant`` (a hash of the text)."""
    return [
        coalesce(doc_id(), lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(text_or_empty()).alias("variant"),
    ]


def pack_row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame by writing it to the cluster's shared scratch folder and reading it back.

    If an executor is lost, at most the current step is recomputed. The step's shuffle files are no longer
    needed and are cleaned up immediately, so a job only needs enough disk space for its largest step.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder, mode="append", compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return scan_parquet(spark, folder, schema=df.schema)
