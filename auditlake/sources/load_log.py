"""Read and write the load log, which has one row per source per completed batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from auditlake.sources.files import exists, create_literal_df, scan_parquet
from auditlake.sources.folders import table_path
from auditlake.sources.lineage import Batch
from auditlake.sources.schemas import LOAD_LOG_SCHEMA, SITE_LOAD_LOG_SCHEMA

LOAD_LOG = "load_log"
SITE_LOAD_LOG = "site_load_log"


def build_load_log_entry(df: DataFrame, source: str, batch: Batch) -> DataFrame:
    """Build the log entry for the rows received from a source in a batch."""
    return df.agg(
        lit(batch.batch_id).alias("batch_id"),
        lit(batch.load_timestamp).alias("load_timestamp"),
        lit(source).alias("source"),
        count("*").alias("rows_received"),
        lit("SUCCESS").alias("status"),
    )


def append_load_log(entries: DataFrame, path: str) -> None:
    """Append a batch's entries to the log as a single file, so that they appear atomically."""
    entries.coalesce(1).write.parquet(path, mode="append")


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the full log, or return an empty DataFrame before the first load."""
    if not exists(spark, path):
        return create_literal_df(spark, [], LOAD_LOG_SCHEMA)
    return scan_parquet(spark, path, schema=LOAD_LOG_SCHEMA).select(
        *LOAD_LOG_SCHEMA.names
    )


def read_all_load_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Union a register folder's local log, with a null ``site_id``, and any logs collected from other sites."""
    local_log = read_load_log(spark, table_path(folder, LOAD_LOG)).selectExpr(
        "bigint(NULL) AS site_id", "*"
    )
    site_log_path = table_path(folder, SITE_LOAD_LOG)
    if not exists(spark, site_log_path):
        return local_log
    return local_log.unionByName(
        scan_parquet(spark, site_log_path, schema=SITE_LOAD_LOG_SCHEMA).select(
            *local_log.columns
        )
    )
