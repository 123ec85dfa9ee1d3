"""Readers for a register folder, which stores bronze tables, the load log and any feeds at ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from auditlake.sources.files import scan_parquet
from auditlake.sources.lineage import Batch
from auditlake.sources.schemas import (
    RECORD_SCHEMA,
    SOURCE_COLUMNS,
    SOURCES,
    UPDATE_SCHEMA,
    text_schema,
)


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a register folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read a source as raw strings, without lineage columns."""
    schema = text_schema(SOURCE_COLUMNS[source])
    return scan_parquet(spark, table_path(folder, source), schema=schema).selectExpr(
        *schema.names
    )


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all six sources, keyed by name."""
    return {source: read_source(spark, folder, source) for source in SOURCES}


def read_bronze(
    spark: SparkSession, folder: str, source: str, default_batch: Batch
) -> DataFrame:
    """Read a source as raw strings with its batch id and load timestamp, using ``default_batch`` where missing."""
    schema = text_schema([*SOURCE_COLUMNS[source], "_batch_id", "_load_timestamp"])
    return fill_missing_batch(
        scan_parquet(spark, table_path(folder, source), schema=schema), default_batch
    )


def fill_missing_batch(df: DataFrame, default_batch: Batch) -> DataFrame:
    """Fill missing batch ids and load timestamps from ``default_batch``."""
    defaults = {
        "_batch_id": default_batch.batch_id,
        "_load_timestamp": default_batch.load_timestamp,
    }
    return df.withColumns(
        {
            name: coalesce(name, lit(value)) if name in df.columns else lit(value)
            for name, value in defaults.items()
        }
    )


def read_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the change feed of new finding versions."""
    return scan_parquet(
        spark, table_path(folder, "finding_updates"), schema=UPDATE_SCHEMA
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of unparsed CSV finding records."""
    return scan_parquet(
        spark, table_path(folder, "finding_csv_records"), schema=RECORD_SCHEMA
    )
