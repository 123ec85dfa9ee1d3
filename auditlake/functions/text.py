"""Text cleaning, normalisation and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

from auditlake.functions.columns import ColumnOrName

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def clean_text(column: ColumnOrName) -> Column:
    """Trim leading and trailing space separators, preserving case, tabs, line breaks and nulls."""
    # btrim with a character set is several times slower, and ASCII text can only contain the plain space.
    is_ascii = length(column) == octet_length(column)
    return when(is_ascii, trim(column)).otherwise(btrim(column, lit(SPACE_SEPARATORS)))


def canonicalise_code(column: ColumnOrName) -> Column:
    """Trim and upper-case a code so that spelling variants can be compared."""
    return upper(clean_text(column))


def normalise_name(column: ColumnOrName) -> Column:
    """Lower-case a name and keep only letters and digits, so matching ignores spacing and punctuation."""
    return regexp_replace(lower(column), r"[^\p{L}\p{Nd}]+", "")


def words(column: ColumnOrName) -> Column:
    """Tokenise text into lower-case words, preserving order. Null returns an empty array."""
    text = lower(coalesce(column, lit("")))
    return regexp_extract_all(text, lit(r"\p{L}[\p{L}\p{M}]*+(?:-[\p{L}\p{M}]++)*+"), 0)
