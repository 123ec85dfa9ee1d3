"""Validation and parsing of individual CSV records stored as strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, lit, regexp_count, regexp_replace

from auditlake.functions.columns import ColumnOrName, as_column

# Inside a quoted field, quotes are escaped by doubling and no other character is special.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


def is_well_formed(
    record: ColumnOrName, num_fields: int | None = None, delimiter: str = ","
) -> Column:
    """Check that each field is unquoted or fully quoted, and that there are ``num_fields`` fields if given.

    Spark's CSV reader is more lenient and would misalign the fields of a record with a stray quote.
    """
    escaped_delimiter = re.escape(delimiter)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long records.
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"{escaped_delimiter}\r\n]*+)'
    quantifier = "*" if num_fields is None else f"{{{num_fields - 1}}}"
    return as_column(record).rlike(
        rf"\A{field_pattern}(?:{escaped_delimiter}{field_pattern}){quantifier}+\z"
    )


def count_fields(record: ColumnOrName) -> Column:
    """Count the fields in a well-formed comma-separated record."""
    unquoted = regexp_replace(record, '"[^"]*+"', "")
    return regexp_count(unquoted, lit(",")).cast("long") + 1


def parse_record(
    record: ColumnOrName, columns: Sequence[str], delimiter: str = ","
) -> Column:
    """Parse a well-formed record into a struct of strings. Empty fields, quoted or not, become null."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    return from_csv(record, schema, {**CSV_QUOTE_OPTIONS, "sep": delimiter})
