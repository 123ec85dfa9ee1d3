"""File and Parquet utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
SUCCESS_MARKER = "_SUCCESS"
#: Sibling of a table's folder, where replaced versions of the table are archived.
REPLACED_DIR = "_replaced"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def estimate_input_bytes(df: DataFrame, sampled_files: int = 64) -> int:
    """Estimate the total size of the input files from an evenly spaced sample. Return 0 if there are none."""
    files = sorted(df.inputFiles())
    sample = [
        resolve_hadoop_path(df.sparkSession, unquote(file))
        for file in files[:: len(files) // sampled_files + 1]
    ]
    sizes = [fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in sample]
    return sum(sizes) * len(files) // max(len(sizes), 1)


def estimate_input_rows(df: DataFrame, sampled_files: int = 32) -> int:
    """Estimate the row count of the Parquet input files from the footers of an evenly spaced sample."""
    files = _list_parquet_inputs(df)
    sample = files[:: len(files) // sampled_files + 1]
    if not sample:
        return 0
    return (
        scan_parquet(df.sparkSession, *sample, schema=StructType()).count()
        * len(files)
        // len(sample)
    )


def read_input_column(df: DataFrame, column_name: str) -> DataFrame:
    """Read a column directly from the Parquet input files. Files that lack it or use another type yield no values."""
    reader = df.sparkSession.read.schema(df.select(column_name).schema).option(
        "ignoreCorruptFiles", "true"
    )
    return reader.option("recursiveFileLookup", "true").parquet(
        *_list_parquet_inputs(df)
    )


def _list_parquet_inputs(df: DataFrame) -> list[str]:
    return [
        escape_glob(unquote(file))
        for file in sorted(df.inputFiles())
        if file.endswith(".parquet")
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def scan_parquet(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files or folders. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write or replace a Parquet folder, adding a success marker once the write completes.

    Existing data stays in place until the new write is complete, and is then moved to ``_replaced``.
    ``partition_by`` must name an integer column.
    """
    spark = df.sparkSession
    path = qualify_path(df.sparkSession, path)
    if not exists(spark, path):
        _write_new(df, path, partition_by)
        return
    require_only_matching_files(
        spark, path, f"{partition_by}=*" if partition_by else "part-*"
    )
    (parent, _, name), attempt_id = path.rpartition("/"), uuid4().hex
    staging_path = f"{parent}/_writing-{attempt_id}"
    try:
        _write_new(df, staging_path, partition_by)
    except BaseException:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    make_folder(spark, f"{parent}/{REPLACED_DIR}")
    _move(spark, path, f"{parent}/{REPLACED_DIR}/{name}-{attempt_id}")
    _move(spark, staging_path, path)


def _write_new(df: DataFrame, path: str, partition_by: str | None) -> None:
    if partition_by:
        # An empty DataFrame would write no partitions, leaving no file to infer the schema from.
        df.drop(partition_by).limit(0).write.parquet(f"{path}/{partition_by}=0")
    df.write.option(MARK_SUCCESS_CONF, "true").parquet(
        path, mode="append", partitionBy=partition_by, compression="zstd"
    )


def _move(spark: SparkSession, path: str, target: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}.")


def require_only_matching_files(spark: SparkSession, path: str, pattern: str) -> None:
    """Raise ``FileExistsError`` if a folder has non-hidden entries that don't match the table's glob pattern."""
    if len(_glob(spark, f"{path}/[!_.]*")) > len(_glob(spark, f"{path}/{pattern}")):
        raise FileExistsError(
            f"{path} holds files that are not part of a table, and is left alone."
        )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_parquet` finished writing this folder."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, with exact size statistics for the planner."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
