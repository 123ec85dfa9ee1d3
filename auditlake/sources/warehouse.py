"""Parquet tables registered in the Spark catalog."""

from __future__ import annotations

import json
from datetime import date
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditlake.sources.files import (
    SUCCESS_MARKER,
    qualify_path,
    glob_paths,
    require_only_matching_files,
    write_parquet,
)
from auditlake.sources.scratch import create_scratch_folder

DEFAULT_DATABASE = "auditlake"


class Warehouse:
    """A database in the session catalog whose tables are stored in folders under ``root``.

    Each table rebuild writes a new ``version-<number>`` folder, and the catalog entry is updated only after
    the write completes. Earlier versions are retained. Each root needs its own database: a table registered
    under the same name but located elsewhere is neither read nor replaced.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against its own warehouse directory.
        self.root = qualify_path(spark, root)
        self.database = database
        self._registering = Lock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(self.root)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"{DEFAULT_DATABASE}_{uuid4().hex}",
        )

    def materialize_table(
        self, df: DataFrame, name: str, as_of: date | None = None
    ) -> DataFrame:
        """Fully replace a table, recording its as-of date, and return the stored table."""
        require_only_matching_files(self.spark, self._path(name), "{version,part}-*")
        self._published_folder(name)
        version_paths = glob_paths(self.spark, f"{self._path(name)}/version-*")
        next_version = (
            max(
                (int(path.rpartition("/")[2].split("-")[1]) for path in version_paths),
                default=0,
            )
            + 1
        )
        folder = f"{self._path(name)}/version-{next_version:08d}{f'-for-{as_of}' if as_of else ''}"
        write_parquet(df, folder)
        return self._publish(name, folder, df.schema)

    def replace_partitions(
        self, df: DataFrame, name: str, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df``, and return the full stored table."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path(name), mode="overwrite", partitionBy=partition_by)
        if not self._has_partitions(name):
            return df.where("false")
        return self.scan_table(name).select(*df.columns)

    def scan_table(self, name: str) -> DataFrame:
        """Read a table by name. A version written by another session is registered in the catalog first."""
        return self._publish(name, self._current_folder(name))

    def built_for(self, name: str) -> date | None:
        """Return the as-of date of a table's current version, if one was recorded."""
        date_suffix = (
            self._current_folder(name)
            .removeprefix(self._path(name))
            .partition("-for-")[2]
        )
        return date.fromisoformat(date_suffix) if date_suffix else None

    def _current_folder(self, name: str) -> str:
        if success_markers := glob_paths(
            self.spark, f"{self._path(name)}/version-*/{SUCCESS_MARKER}"
        ):
            return max(success_markers).rpartition("/")[0]
        if glob_paths(self.spark, f"{self._path(name)}/{{*=*,part-*}}"):
            return self._path(name)
        raise FileNotFoundError(
            f"The table {name} has not been built under {self.root}."
        )

    def _published_folder(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(self._full_name(name)):
            return None
        (metadata_row,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self._full_name(name)} AS JSON"
        ).collect()
        location = json.loads(metadata_row[0]).get("location", "/")
        for folder in (
            qualify_path(self.spark, location),
            qualify_path(self.spark, unquote(location)),
        ):
            if f"{folder}/".startswith(f"{self._path(name)}/"):
                return folder
        raise FileExistsError(
            f"{self.database}.{name} lies outside {self.root}. Use another database."
        )

    def _publish(
        self, name: str, folder: str, schema: StructType | None = None
    ) -> DataFrame:
        table = self._full_name(name)
        with self._registering:
            if (published_folder := self._published_folder(name)) != folder:
                schema = schema or self.spark.read.parquet(folder).schema
                if (
                    published_folder
                    and self.spark.table(table).schema.simpleString()
                    == schema.simpleString()
                ):
                    self.spark.sql(
                        f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(folder)}"
                    )
                else:
                    # The table is external, so dropping it doesn't delete its files.
                    self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                    is_partitioned = self._has_partitions(name)
                    self.spark.catalog.createTable(
                        table, folder, "parquet", None if is_partitioned else schema
                    )
            if self._has_partitions(name):
                self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    def _has_partitions(self, name: str) -> bool:
        return bool(glob_paths(self.spark, f"{self._path(name)}/*=*"))

    def _full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
