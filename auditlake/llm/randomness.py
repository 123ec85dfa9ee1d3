"""Statistical tests of whether a string was drawn uniformly at random from its encoding's alphabet."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    cbrt,
    coalesce,
    exp,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    position,
    size,
    split,
    sqrt,
    transform,
    when,
)

from auditlake.llm.expressions import array_sum, let, make_struct


class Encoding(NamedTuple):
    """An alphabet and its ``contrast``: the bits of evidence per character that separate ordinary text from random."""

    name: str
    alphabet: str
    contrast: float


#: A string is assigned the first encoding that contains all its characters. Words, names and numbers fit
#: the low-contrast alphabets, so strings in those must be much longer to be classified as random.
ENCODINGS = (
    Encoding("decimal", digits, 0.1),
    Encoding("hex", digits + "abcdef", 0.6),
    Encoding("hex", digits + "ABCDEF", 0.6),
    Encoding("letters", ascii_lowercase, 0.08),
    Encoding("letters", ascii_uppercase, 0.08),
    Encoding("base32", ascii_uppercase + "234567", 0.5),
    Encoding("base36", digits + ascii_lowercase, 0.5),
    Encoding("base36", digits + ascii_uppercase, 0.5),
    Encoding("letters", ascii_letters, 0.2),
    Encoding("base62", digits + ascii_letters, 0.5),
    Encoding("base64", digits + ascii_letters + "+/", 0.5),
    Encoding("base64url", digits + ascii_letters + "-_", 0.5),
)
#: At or below this length, the tests cannot distinguish ordinary text from a random string.
BLIND_LENGTH = 10

# In code point order, digits come first, uppercase letters start at "A" and lowercase letters at "a".
_CHAR_CLASS_BOUNDARIES = ("A", "a")


def assess_randomness(token: Column) -> Column:
    """Return a struct of the token's ``encoding``, ``randomness`` and ``text_chance``.

    ``randomness`` is the p-value under the null hypothesis that the token is random. It combines three
    tests using Fisher's method: chi-squared uniformity over the alphabet, a runs test on digits, uppercase
    and lowercase letters, and serial correlation between consecutive symbols.

    ``text_chance`` is the p-value under the opposite hypothesis: the probability that ordinary text scores
    at least this high. The ``randomness`` of text is modeled as Beta(a, 1), where a halves for each bit of
    contrast accumulated beyond ``BLIND_LENGTH`` characters. The token must have at least two characters,
    all from one encoding.
    """

    def run_tests(encoding: Column) -> Column:
        symbols = transform(
            split(token, ""), lambda char: position(char, encoding.alphabet) - 1
        )
        beta_shape = F.pow(
            2.0, -encoding.contrast * greatest(length(token) - BLIND_LENGTH, lit(0))
        )
        return let(
            let(symbols, lambda values: _fisher_combined_p_value(values, encoding)),
            lambda p: make_struct(
                encoding=encoding["name"],
                randomness=p,
                text_chance=1 - F.pow(p, beta_shape),
            ),
        )

    return let(_detect_encoding(token), run_tests)


def _detect_encoding(token: Column) -> Column:
    def to_struct(encoding: Encoding) -> Column:
        alphabet = "".join(sorted(encoding.alphabet))
        upper_start, lower_start = (
            sum(char < boundary for char in alphabet)
            for boundary in _CHAR_CLASS_BOUNDARIES
        )
        class_probs = [
            count / len(alphabet)
            for count in (
                upper_start,
                lower_start - upper_start,
                len(alphabet) - lower_start,
            )
        ]
        p_same_pair, p_same_triple = (
            sum(prob**power for prob in class_probs) for power in (2, 3)
        )
        return expr(
            f"named_struct('name', '{encoding.name}', 'alphabet', '{alphabet}', 'size', {len(alphabet)}D,"
            f" 'contrast', {encoding.contrast}D, 'capitals', {upper_start}, 'small', {lower_start},"
            f" 'alike', {p_same_pair}D, 'three_alike', {p_same_triple}D)"
        )

    return coalesce(
        *[
            when(btrim(token, lit(encoding.alphabet)) == "", to_struct(encoding))
            for encoding in ENCODINGS
        ]
    )


def _fisher_combined_p_value(symbols: Column, encoding: Column) -> Column:
    neg_log_p_sum = -(
        log(_normal_upper_tail(_uniformity_z_score(symbols, encoding)))
        + log(2 * _normal_upper_tail(F.abs(_runs_z_score(symbols, encoding))))
        + log(
            2
            * _normal_upper_tail(F.abs(_serial_correlation_z_score(symbols, encoding)))
        )
    )
    return let(neg_log_p_sum, lambda x: exp(-x) * (1 + x + x * x / 2))


def _uniformity_z_score(symbols: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared statistic over the full alphabet as a z-score (Wilson-Hilferty transform)."""
    counts = transform(
        array_distinct(symbols),
        lambda symbol: size(symbols) - size(array_remove(symbols, symbol)),
    )
    sum_of_squares = array_sum(counts, lambda count: count.cast("long") * count)
    chi_squared = encoding.size * sum_of_squares / size(symbols) - size(symbols)
    variance = 2 / (9 * (encoding.size - 1))
    return (cbrt(chi_squared / (encoding.size - 1)) - 1 + variance) / sqrt(variance)


def _runs_z_score(symbols: Column, encoding: Column) -> Column:
    """Return the z-score of the number of character class transitions. A single-class alphabet is split in half."""
    is_single_class = encoding.alike == 1
    p_same_pair = when(is_single_class, 1 / 2).otherwise(encoding.alike)
    p_same_triple = when(is_single_class, 1 / 4).otherwise(encoding.three_alike)

    def classify_symbol(symbol: Column) -> Column:
        char_class = (symbol >= encoding.capitals).cast("int") + (
            symbol >= encoding.small
        ).cast("int")
        return when(
            is_single_class, (2 * symbol >= encoding.size).cast("int")
        ).otherwise(char_class)

    n_pairs = size(symbols) - 1
    n_transitions = let(
        transform(symbols, classify_symbol),
        lambda classes: _sum_adjacent_pairs(classes, lambda a, b: a != b),
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair * p_same_pair
    )
    return (n_transitions - n_pairs * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation_z_score(symbols: Column, encoding: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation, centered on the alphabet's mean."""
    max_symbol = encoding.size - 1
    sum_of_products = _sum_adjacent_pairs(
        symbols, lambda a, b: (2 * a - max_symbol) * (2 * b - max_symbol)
    )
    return (
        sum_of_products
        / ((encoding.size * encoding.size - 1) / 3)
        / sqrt(size(symbols) - 1)
    )


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    terms = transform(
        F.slice(values, 2, size(values)), lambda value, i: pair_fn(values[i], value)
    )
    return array_sum(terms, lambda value: value)


def _normal_upper_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability, using a logistic approximation accurate to 0.0002."""
    return let(
        least(z, lit(15.0)), lambda x: 1 / (1 + exp(1.5976 * x + 0.070566 * x * x * x))
    )
