"""Silver layer: cleaned and typed sources. Each table needs only a projection and a filter, with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from auditlake.functions.ageing import days_open, is_overdue
from auditlake.functions.codes import (
    normalise_rag,
    normalise_severity,
    normalise_status,
)
from auditlake.functions.dates import safe_date
from auditlake.functions.scores import safe_score
from auditlake.functions.text import canonicalise_code, clean_text
from auditlake.sources.schemas import SOURCE_COLUMNS, column_kind

PASSTHROUGH_LINEAGE_COLUMNS = ("_batch_id", "_load_timestamp")
REQUIRED_IDS = ("finding_id", "audit_id")

# Normaliser for each finding code column. The value before normalisation is kept in ``<name>_raw``.
CODE_NORMALISERS = {
    "finding_rag_status": normalise_rag,
    "finding_status": normalise_status,
    "finding_severity": normalise_severity,
}
_CLEANERS = {"id": col, "date": safe_date, "score": safe_score, "text": clean_text}


def silver_table(source: str, bronze: DataFrame, as_of: date) -> DataFrame:
    """Build the silver table for a source. Only findings are validated; other sources keep every row."""
    return (
        silver_findings(bronze, as_of)
        if source == "findings"
        else clean_source(source, bronze)
    )


def silver_findings(
    bronze: DataFrame,
    as_of: date | Column,
    carry: Sequence[str] = PASSTHROUGH_LINEAGE_COLUMNS,
) -> DataFrame:
    """Clean and validate findings, normalise their codes and age them to ``as_of``. Duplicates are kept.

    Validation runs after parsing: an unparseable opened date drops the row, while an unparseable
    closed date becomes null and passes.
    """
    findings = filter_not_null(clean_source("findings", bronze, carry), REQUIRED_IDS)
    findings = filter_valid_date_order(findings, "opened_date", "closed_date")
    return with_ageing(with_normalised_codes(findings), as_of)


def clean_source(
    source: str, bronze: DataFrame, carry: Sequence[str] = PASSTHROUGH_LINEAGE_COLUMNS
) -> DataFrame:
    """Clean a source's columns and append the ``carry`` columns unchanged.

    Ids are unchanged, text is trimmed, and dates and scores are parsed, becoming null if invalid.
    """
    return bronze.select(*map(_clean_column, SOURCE_COLUMNS[source]), *carry)


@cache
def _clean_column(name: str) -> Column:
    if name in CODE_NORMALISERS:
        return canonicalise_code(name).alias(f"{name}_raw")
    return _CLEANERS[column_kind(name)](name).alias(name)


@cache
def _normalise_code(name: str) -> Column:
    return CODE_NORMALISERS[name](f"{name}_raw")


def with_normalised_codes(findings: DataFrame) -> DataFrame:
    """Add the normalised RAG colour, status and severity, derived from the cleaned findings' raw codes."""
    return findings.withColumns(
        {name: _normalise_code(name) for name in CODE_NORMALISERS}
    )


def with_ageing(findings: DataFrame, as_of: date | Column) -> DataFrame:
    """Add ``days_open`` and ``is_overdue`` to normalised findings."""
    return findings.withColumns(
        {
            "days_open": days_open("opened_date", "closed_date", as_of),
            "is_overdue": is_overdue("finding_status", "due_date", as_of),
        }
    )


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all of ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_valid_date_order(
    df: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Keep rows that have a start date and whose end date is either null or on or after it."""
    # Spark re-parses a date for every reference to it in a filter, so reference each column only once.
    return df.where(coalesce(end_column, lit(date.max)) >= col(start_column))
