"""Tests for CSV parsing: field values and row order are preserved, and malformed records are detected.

All records are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import gzip
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlake.functions.records import count_fields, is_well_formed, parse_record
from auditlake.plans.bronze import malformed_records
from auditlake.sources.schemas import text_schema
from tests.registers import make_df, make_records, collect_sorted_rows

COLUMNS = ("a", "b", "c")
ALPHABET = 'a ",;\n\r\t\\#\0é\u2028'
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "40",
    "spark.sql.files.openCostInBytes": "1",
}
MALFORMED_CSV_CASES = {
    "too short": ("1,2", "record 2 is malformed"),
    "too long": ("1,2,3,4", "record 2 is malformed"),
    "text after a closing quote": ('1,"x"y,3', "record 2 is malformed"),
    "stray quote": ('1,5" disk,3', "has an unclosed quote"),
    "two stray quotes": ('1,5" disk,3\n1,3" disk,3', "record 2 is malformed"),
    "unclosed last field": ('1,2,"3', "has an unclosed quote"),
}


def generate_random_rows(count):
    rng = random.Random(count)
    return [
        tuple(
            "".join(rng.choices(ALPHABET, k=rng.randrange(9))) or None for _ in COLUMNS
        )
        for _ in range(count)
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text(ALPHABET) | st.text()] * 3), min_size=1, max_size=30)
)
def test_quoted_records_round_trip(spark, rows):
    records = [
        [",".join('"' + field.replace('"', '""') + '"' for field in row)]
        for row in rows
    ]
    parsed_df = make_df(spark, "text string", records).select(
        is_well_formed("text", 3), count_fields("text"), parse_record("text", COLUMNS)
    )
    expected = [(True, 3, tuple(field or None for field in row)) for row in rows]
    assert [
        (is_valid, count, tuple(fields))
        for is_valid, count, fields in parsed_df.collect()
    ] == expected


def test_parses_long_record_without_truncation(spark):
    field = 'he said "no",\n' * 100_000
    df = make_df(spark, "text string", [['x,"' + field.replace('"', '""') + '",']])
    parsed_df = df.select(is_well_formed("text", 3), parse_record("text", COLUMNS)["b"])
    assert tuple(parsed_df.first()) == (True, field)


def test_reports_first_error_for_each_malformed_record(spark):
    expected = [
        ("", "empty", None),
        (" ", "too_few_fields", 1),
        ('"a,b",c', "too_few_fields", 2),
        ("," * 13, "too_many_fields", 14),
        ('a"b' + "," * 12, "bad_quoting", None),
        ('"a"b' + "," * 12, "bad_quoting", None),
        ("," * 12 + "\n", "bad_quoting", None),
    ]
    records = [[text] for text, *_ in expected] + [["," * 12]]
    assert collect_sorted_rows(
        malformed_records(make_df(spark, "record_text string", records))
    ) == sorted(expected)
