"""Bronze layer: an unmodified Parquet copy of each source's latest extract, with lineage columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    when,
)

from auditlake.concurrency import run_concurrently
from auditlake.functions.columns import first_matching_label, sum_or_zero
from auditlake.functions.records import count_fields, is_well_formed, parse_record
from auditlake.operators.joins import union_all
from auditlake.operators.ordered import OrderedGroups
from auditlake.sources.csv_files import CsvLayout, detected_layouts, numbered_records
from auditlake.sources.files import (
    exists,
    is_complete,
    create_literal_df,
    scan_parquet,
    write_parquet,
)
from auditlake.sources.folders import table_path
from auditlake.sources.lineage import (
    ROW_NUMBER,
    Batch,
    number_parquet_rows,
    add_lineage_columns,
)
from auditlake.sources.load_log import (
    LOAD_LOG,
    append_load_log,
    build_load_log_entry,
    read_load_log,
)
from auditlake.sources.schemas import (
    FINDING_COLUMNS,
    SOURCE_COLUMNS,
    SOURCES,
    column_kind,
    text_schema,
)

logger = logging.getLogger(__name__)


class UnfinishedLoadError(RuntimeError):
    """Raised when bronze contains rows from a batch that is missing from the load log."""


def _read_csv_extract(
    spark: SparkSession, path: str, required: Sequence[str]
) -> DataFrame:
    return numbered_records(spark, [path], required)


def _read_parquet_extract(
    spark: SparkSession, path: str, required: Sequence[str]
) -> DataFrame:
    df = scan_parquet(spark, path)
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
    string_cols = [
        col(f"`{name}`").cast("string") for name in df.columns if name != ROW_NUMBER
    ]
    return number_parquet_rows(df).select(*string_cols, ROW_NUMBER)


#: Reader for each supported extract format. Each returns string columns plus a row number.
EXTRACT_READERS = {"csv": _read_csv_extract, "parquet": _read_parquet_extract}


def ingest(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    batch: Batch | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Ingest ``<raw_dir>/<source>.<file_format>`` for all six sources as one batch and return its log entries.

    A batch is logged only after all of its sources have landed. To recover from a failure, rerun the
    same batch: only the missing sources are loaded. Rerunning a logged batch is a no-op.
    """
    batch = batch or Batch.new()
    log_path = table_path(bronze_dir, LOAD_LOG)
    is_current_batch = col("batch_id") == batch.batch_id
    if read_load_log(spark, log_path).where(is_current_batch).isEmpty():
        logger.info("Loading batch %s of %s", batch.batch_id, batch.load_timestamp)
        land_sources(spark, raw_dir, bronze_dir, batch, file_format=file_format)
        entries = [
            build_load_log_entry(
                _read_bronze_table(spark, bronze_dir, source), source, batch
            )
            for source in SOURCES
        ]
        append_load_log(union_all(entries), log_path)
        logger.info("Batch %s is complete", batch.batch_id)
    return read_load_log(spark, log_path).where(is_current_batch)


def land_sources(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    batch: Batch,
    sources: Sequence[str] = SOURCES,
    file_format: str = "csv",
) -> None:
    """Overwrite the bronze table of each source that doesn't contain this batch yet.

    Nothing is written unless every extract exists, has the required columns and has no unclosed quotes.
    """
    paths = {source: f"{raw_dir}/{source}.{file_format}" for source in sources}
    if missing := [path for path in paths.values() if not exists(spark, path)]:
        raise FileNotFoundError(f"Missing extracts: {', '.join(missing)}")
    extracts = run_concurrently(
        spark,
        lambda source: EXTRACT_READERS[file_format](
            spark, paths[source], SOURCE_COLUMNS[source]
        ),
        [
            source
            for source in sources
            if not _contains_batch(spark, bronze_dir, source, batch)
        ],
    )

    def write_source(source: str) -> None:
        write_parquet(
            add_lineage_columns(extracts[source], source, batch),
            table_path(bronze_dir, source),
        )
        logger.info("Landed %s in batch %s", source, batch.batch_id)

    run_concurrently(spark, write_source, extracts)


def _contains_batch(
    spark: SparkSession, bronze_dir: str, source: str, batch: Batch
) -> bool:
    if not is_complete(spark, table_path(bronze_dir, source)):
        return False
    batch_row = (
        _read_bronze_table(spark, bronze_dir, source)
        .select("_batch_id", "_load_timestamp")
        .first()
    )
    return batch_row is not None and Batch(*batch_row) == batch


def _read_bronze_table(spark: SparkSession, bronze_dir: str, source: str) -> DataFrame:
    schema = text_schema([*SOURCE_COLUMNS[source], "_load_timestamp", "_batch_id"])
    return scan_parquet(
        spark, table_path(bronze_dir, source), schema=schema.add(ROW_NUMBER, "long")
    )


def read_csv_layouts(
    spark: SparkSession, bronze_dir: str, source: str
) -> list[CsvLayout]:
    """Return the delimiters, line endings and column orders :func:`ingest` detected in a source's CSV files."""
    return detected_layouts(scan_parquet(spark, table_path(bronze_dir, source)))


def require_logged_batches(
    spark: SparkSession, bronze_dir: str, bronze_dfs: Iterable[DataFrame]
) -> None:
    """Raise if a bronze table contains an unlogged batch, since downstream tables would mix loads."""
    batch_cols = ("_batch_id", "_load_timestamp")
    batch_dfs = [
        df.select(*batch_cols)
        for df in bronze_dfs
        if set(batch_cols) <= set(df.columns)
    ]
    if not batch_dfs:
        return
    batches = (
        union_all(batch_dfs).dropna().distinct().toDF("batch_id", "load_timestamp")
    )
    if unlogged := batches.join(
        read_load_log(spark, table_path(bronze_dir, LOAD_LOG)), "batch_id", "anti"
    ).first():
        raise UnfinishedLoadError(
            f"Finish loading batch {unlogged.batch_id} of {unlogged.load_timestamp} first."
        )


def compute_control_totals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute control totals per source and batch, to reconcile with the load log and upstream totals.

    ``filled_fields`` counts the non-null source fields, and ``text_chars`` sums their lengths,
    excluding date and score columns.
    """

    def compute_row_metrics(source: str) -> DataFrame:
        columns = SOURCE_COLUMNS[source]
        text_cols = [name for name in columns if column_kind(name) in ("id", "text")]
        return _read_bronze_table(spark, bronze_dir, source).selectExpr(
            f"'{source}' AS source",
            "_batch_id AS batch_id",
            f"{ROW_NUMBER} AS row_num",
            " + ".join(f"int({name} IS NOT NULL)" for name in columns)
            + " AS filled_fields",
            " + ".join(f"coalesce(length({name}), 0L)" for name in text_cols)
            + " AS text_chars",
        )

    # Count distinct row numbers with bucketed bitmaps to avoid shuffling each value individually.
    sum_aggs = [F.sum(name).alias(name) for name in ("filled_fields", "text_chars")]
    return (
        union_all(compute_row_metrics(source) for source in SOURCES)
        .groupBy("source", "batch_id", bitmap_bucket_number("row_num"))
        .agg(
            count("*").alias("bronze_rows"),
            *sum_aggs,
            bitmap_construct_agg(bitmap_bit_position("row_num")).alias("row_nums"),
            F.max("row_num").alias("last_row_num"),
        )
        .groupBy("source", "batch_id")
        .agg(
            F.sum("bronze_rows").alias("bronze_rows"),
            *sum_aggs,
            F.sum(bitmap_count("row_nums")).alias("distinct_row_nums"),
            F.max("last_row_num").alias("last_row_num"),
        )
    )


def compute_column_totals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute control totals per source column, to detect values loaded into the wrong column.

    ``filled`` counts the non-null values. ``distinct_values`` and ``text_chars`` are null for dates and
    scores, whose formatting can vary upstream. An empty source yields zeros.
    """
    keys = ["source", "column_name"]
    source_columns = [
        (source, name) for source in SOURCES for name in SOURCE_COLUMNS[source]
    ]
    text_cols = {
        name for _, name in source_columns if column_kind(name) in ("id", "text")
    }

    def unpivot_source(source: str) -> DataFrame:
        column_names = SOURCE_COLUMNS[source]
        # Truncate dates and scores to empty strings so that only their null status is shuffled.
        value_exprs = [
            name if name in text_cols else f"left({name}, 0) AS {name}"
            for name in column_names
        ]
        bronze_df = _read_bronze_table(spark, bronze_dir, source).selectExpr(
            f"'{source}' AS source", *value_exprs
        )
        return bronze_df.unpivot("source", list(column_names), "column_name", "value")

    value_counts = (
        union_all(map(unpivot_source, SOURCES)).groupBy(*keys, "value").count()
    )
    is_text = col("column_name").isin(*text_cols)
    return (
        union_all(
            [value_counts, create_literal_df(spark, source_columns, text_schema(keys))],
            fill_missing=True,
        )
        .groupBy(*keys)
        .agg(
            sum_or_zero("count").alias("bronze_rows"),
            sum_or_zero("count", isnotnull("value")).alias("filled"),
            when(is_text, count("value")).alias("distinct_values"),
            when(is_text, sum_or_zero(length("value") * col("count"))).alias(
                "text_chars"
            ),
        )
    )


def reconcile_log(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Full outer join the load log with the bronze control totals. Overwritten batches get zero totals.

    Batches missing from the log appear with a null ``status``.
    """
    load_log = read_load_log(spark, table_path(bronze_dir, LOAD_LOG))
    totals = compute_control_totals(spark, bronze_dir)
    join_keys = ["source", "batch_id"]
    return load_log.join(totals, join_keys, "full").fillna(
        0, totals.drop(*join_keys).columns
    )


def parse_findings(records: DataFrame) -> DataFrame:
    """Parse the ``record_text`` of well-formed CSV records and append the finding columns."""
    parsed = records.withColumn("_fields", parse_record("record_text", FINDING_COLUMNS))
    return parsed.select(*records.columns, "_fields.*")


def findings_from_records(records: DataFrame, batch: Batch) -> DataFrame:
    """Build bronze findings from the well-formed CSV records, numbered consecutively by ``file_pos``."""
    numbered = (
        OrderedGroups.of(records, [], ["file_pos"])
        .where(is_well_formed("record_text", len(FINDING_COLUMNS)))
        .with_position(ROW_NUMBER)
        .rows()
    )
    return add_lineage_columns(
        parse_findings(numbered).drop(*records.columns), "findings", batch
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed CSV records with their first ``fault`` and, if parseable, ``field_count``."""
    expected_count = len(FINDING_COLUMNS)
    is_empty = col("record_text") == ""
    field_count = col("field_count")
    fault_rules = {
        "empty": is_empty,
        "bad_quoting": field_count.isNull(),
        "too_few_fields": field_count < expected_count,
    }
    is_parseable = ~is_empty & is_well_formed("record_text")
    return (
        records.where(
            ~coalesce(is_well_formed("record_text", expected_count), lit(False))
        )
        .withColumn("field_count", when(is_parseable, count_fields("record_text")))
        .select(
            *records.columns,
            first_matching_label(fault_rules, "too_many_fields").alias("fault"),
            field_count,
        )
    )
