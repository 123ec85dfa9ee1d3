"""Column expression helpers for text and array columns."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def find_all(text: Column, pattern: str = WORD_PATTERN, group: int = 0) -> Column:
    """Extract all leftmost, non-overlapping regex matches. The default pattern matches words."""
    return regexp_extract_all(text, lit(pattern), group)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), body)[0]


def project_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns that downstream filters and projections can read without recomputing it."""
    return inline(array(struct_col))


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum the integer-valued ``func`` over the elements of an array."""
    return aggregate(
        values, lit(0).cast("long"), lambda acc, x: acc + func(x).cast("long")
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array. Doubling the stride keeps the work at O(n log n)."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(F.size(items) + 1).cast("int"))
        return aggregate(levels, items, scan_step)

    return let(values, scan)


def word_ngrams(words: Column, size: int) -> Column:
    """Return all space-joined n-grams of ``size`` words. ``words`` must be cheap to evaluate."""
    first_words = F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(" ", word, *[words[i + k] for k in range(1, size)]),
    )
