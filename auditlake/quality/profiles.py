"""Raw column profiling. Each function takes string-typed DataFrames by source name and scans each once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, length, posexplode

from auditlake.functions.columns import first_matching_label, sum_or_zero
from auditlake.functions.dates import safe_date
from auditlake.functions.scores import DECIMAL_PATTERN
from auditlake.functions.text import clean_text
from auditlake.operators.copies import COPIES_COLUMN, collapse_duplicates
from auditlake.operators.joins import union_all
from auditlake.sources.files import create_literal_df
from auditlake.sources.schemas import column_kind, text_schema

_BIGINT_PATTERN = r"\A[+-]?\d{1,18}\z"


def profile_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null, blank, padded and distinct counts, maximum length and most frequent value."""
    column_metadata, cells = _unpivot(sources)
    value, trimmed = col("value"), col("trimmed")
    mode_sql = f"min(struct(-{COPIES_COLUMN}, value)) FILTER (WHERE value IS NOT NULL)"
    profile = (
        collapse_duplicates(cells)
        .withColumn("trimmed", clean_text(value))
        .groupBy("column_id")
        .agg(
            sum_or_zero(COPIES_COLUMN).alias("row_count"),
            sum_or_zero(COPIES_COLUMN, value.isNull()).alias("null_count"),
            sum_or_zero(COPIES_COLUMN, trimmed == "").alias("blank_count"),
            sum_or_zero(COPIES_COLUMN, ~trimmed.isin("", value)).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).cast("long").alias("max_length"),
            expr(mode_sql)["value"].alias("top_value"),
            expr(f"max({COPIES_COLUMN}) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
    count_columns = [name for name in profile.columns if name.endswith("_count")]
    return (
        _join_column_metadata(column_metadata, profile)
        .drop("column_position")
        .fillna(0, count_columns)
    )


def infer_types(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's non-blank values that parse as each type, and infer the narrowest type that fits all."""
    column_metadata, cells = _unpivot(sources)
    # Values that start with a letter match no candidate type. Replacing them with one placeholder keeps
    # them out of the shuffle, and the rest are tested once per distinct value.
    value_or_placeholder = expr(
        "CASE WHEN value BETWEEN 'A' AND '{' THEN 'text' ELSE value END"
    )
    value_counts = collapse_duplicates(
        cells.withColumn("value", value_or_placeholder)
    ).withColumn("value", clean_text("value"))
    value = col("value")
    type_counts = value_counts.groupBy("column_id").agg(
        sum_or_zero(COPIES_COLUMN, value != "").alias("filled"),
        sum_or_zero(COPIES_COLUMN, value.rlike(_BIGINT_PATTERN)).alias(
            "integer_values"
        ),
        sum_or_zero(COPIES_COLUMN, value.rlike(DECIMAL_PATTERN)).alias("number_values"),
        sum_or_zero(COPIES_COLUMN, safe_date(value).isNotNull()).alias("date_values"),
    )
    candidate_types = {
        "bigint": "integer_values",
        "double": "number_values",
        "date": "date_values",
    }
    type_conditions = {
        name: expr(f"filled > 0 AND {count_column} = filled")
        for name, count_column in candidate_types.items()
    }
    type_counts = _join_column_metadata(column_metadata, type_counts).fillna(0)
    return type_counts.withColumn(
        "inferred_type", first_matching_label(type_conditions, "string")
    )


def profile_date_values(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw value in the date columns, with its row count and parsed date, if any."""
    column_metadata, cells = _unpivot(
        {
            source: df.select(*date_columns)
            for source, df in sources.items()
            if (
                date_columns := [
                    name for name in df.columns if column_kind(name) == "date"
                ]
            )
        }
    )
    value_counts = collapse_duplicates(cells.where("value IS NOT NULL")).join(
        column_metadata, "column_id"
    )
    return value_counts.select(
        "source",
        "column_name",
        col("value").alias("raw_value"),
        safe_date("value").alias("parsed_date"),
        col(COPIES_COLUMN).alias("row_count"),
    )


def _unpivot(sources: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return column metadata keyed by ``column_id``, and one ``(column_id, value)`` row per cell."""
    metadata_rows, cell_dfs = [], []
    for source, df in sources.items():
        first_id = len(metadata_rows)
        metadata_rows += [
            (source, name, index + 1, first_id + index)
            for index, name in enumerate(df.columns)
        ]
        exploded = df.select(posexplode(array(*df.columns)))
        cell_dfs.append(
            exploded.selectExpr(f"{first_id} + pos AS column_id", "col AS value")
        )
    schema = (
        text_schema(["source", "column_name"])
        .add("column_position", "long")
        .add("column_id", "integer")
    )
    return create_literal_df(
        cell_dfs[0].sparkSession, metadata_rows, schema
    ), union_all(cell_dfs)


def _join_column_metadata(column_metadata: DataFrame, stats: DataFrame) -> DataFrame:
    """Join column metadata to per-column statistics, keeping the columns of empty tables."""
    # Safe to broadcast: there is at most one row per column.
    return column_metadata.join(broadcast(stats), "column_id", "left").drop("column_id")
