"""Intermediate results, written to the cluster's shared storage so that they survive executor loss.

Each result gets a new, uniquely named folder under ``spark.checkpoint.dir``, which is cleaned up
by the run that created it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from auditlake.sources.files import MARK_SUCCESS_CONF, resolve_hadoop_path, scan_parquet

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="auditlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the application or the enclosing :func:`scratch_scope` exits."""
    folder = f"{get_checkpoint_dir(spark)}/auditlake-{label}-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they don't accumulate in long-running jobs."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialise(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, using ``spark`` if given.

    This truncates the lineage and gives the planner accurate size statistics for downstream joins.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    rows.write.option(MARK_SUCCESS_CONF, "false").parquet(folder, mode="append")
    return scan_parquet(spark, folder, schema=rows.schema)
