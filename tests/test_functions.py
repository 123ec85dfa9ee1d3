"""Edge-case tests for the column expressions."""

from __future__ import annotations

import random
import sys
import unicodedata
from datetime import date, datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, date_sub, lit

from auditlake.functions import ageing, codes, dates, scores, text
from tests.registers import AS_OF, make_df, collect_sorted_rows


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression over a column named 'value' and map each input value to its result."""
    df = make_df(spark, f"value {data_type}", [[value] for value in values])
    return dict(zip(values, (row[0] for row in df.select(expression).collect())))


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert set(text.SPACE_SEPARATORS) == {
        c for c in characters if unicodedata.category(c) == "Zs"
    }


def test_clean_text_trims_only_space_separators(spark):
    expected = {
        "  a b ": "a b",
        "\u00a0 é\u2003\u3000": "é",
        "\t a \n": "\t a \n",
        " \u3000 ": "",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.clean_text("value"), expected) == expected


def test_normalise_name_ignores_case_and_punctuation_but_not_accents(spark):
    expected = {"Ab-C 1.": "abc1", "ÁB c": "ábc", " - ": "", None: None}
    assert (
        evaluate_expression(spark, text.normalise_name("value"), expected) == expected
    )


def test_safe_date_requires_valid_year_month_and_day(spark):
    parseable = ["2024-03-05", "2024/03/05", "2024-3-5", "\u3000 2024-03-05\u00a0"]
    parseable += [
        "2024-03-05 23:59",
        "2024-03-05T23:59:59-11:00",
        "2024-03-05 99:99\nor so",
    ]
    unparseable = [
        "2024-02-30",
        "2023-02-29",
        "2024-03",
        "2024",
        "05/03/2024",
        "0000-01-01",
        "n/a",
    ]
    unparseable += [
        "2024-03-05 approx",
        "2024-03-05T",
        "2024-03-05\n",
        "\t2024-03-05",
        "",
        None,
    ]
    unparseable += [
        "12024-03-05",
        "+2024-03-05",
        "2024-03-005",
        "\uff12\uff10\uff12\uff14-03-05",
    ]
    expected = dict.fromkeys(parseable, date(2024, 3, 5)) | dict.fromkeys(unparseable)
    expected |= {"0001-01-01": date.min, "9999-12-31": date.max}
    assert evaluate_expression(spark, dates.safe_date("value"), expected) == expected


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("date", date(2024, 3, 5)),
        ("timestamp_ntz", datetime(2024, 3, 5, 23, 30)),
        ("timestamp", datetime(2024, 3, 5, 23, 30, tzinfo=timezone.utc)),
    ],
)
def test_safe_date_accepts_date_and_timestamp_columns(spark, kind, value):
    assert evaluate_expression(spark, dates.safe_date("value"), [value], kind) == {
        value: date(2024, 3, 5)
    }


def test_safe_score_parses_only_plain_decimals(spark):
    expected = {"7.5": 7.5, " +7\u00a0": 7.0, "-12": -12.0}
    expected |= dict.fromkeys(
        ["7,5", "NaN", "Infinity", "1e1", "7.", ".5", "7d", "7\t", "", None]
    )
    assert evaluate_expression(spark, scores.safe_score("value"), expected) == expected


def test_safe_score_accepts_numeric_columns(spark):
    results = evaluate_expression(
        spark, scores.safe_score("value"), [7.5, 1e-5, float("nan")], "double"
    )
    assert list(results.values()) == [7.5, 1e-5, None]


@pytest.mark.parametrize(
    ("normalise", "expected"),
    [
        (
            codes.normalise_rag,
            {" a ": "Amber", "Amber Flag": "Amber", "g": "Green", "R": "Red"},
        ),
        (
            codes.normalise_rag,
            dict.fromkeys(["Red Flag", "Amber\t", "", None], "Unknown"),
        ),
        (
            codes.normalise_status,
            {"in progress": "In Progress", "IN_PROGRESS": "Unknown"},
        ),
        (codes.normalise_severity, {"cRITICAL": "Critical", "Severe": "Unknown"}),
    ],
)
def test_codes_match_exactly_after_trimming_and_upper_casing(
    spark, normalise, expected
):
    assert (
        evaluate_expression(spark, normalise(text.canonicalise_code("value")), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("period", "ages"),
    [
        (dates.CURRENT, range(-5, 91)),
        (dates.THREE_MONTHS_AGO, range(90, 181)),
        (dates.SIX_MONTHS_AGO, range(180, 271)),
        (dates.TWELVE_MONTHS_AGO, range(360, 451)),
    ],
)
def test_period_bounds_are_inclusive(spark, period, ages):
    date_col = date_sub(lit(AS_OF), "value")
    results = evaluate_expression(
        spark, dates.in_period(date_col, AS_OF, period), range(-5, 500), "int"
    )
    assert [age for age, is_in_period in results.items() if is_in_period] == list(ages)


def test_age_band_upper_bounds_are_inclusive(spark):
    expected = {
        1: "1-30",
        30: "1-30",
        31: "31-90",
        180: "91-180",
        365: "181-365",
        366: "366+",
    }
    assert (
        evaluate_expression(spark, ageing.age_band("value"), expected, "int")
        == expected
    )


def test_trend_direction_threshold_is_exclusive(spark):
    expected = {-0.51: "Improving", 0.51: "Deteriorating"}
    expected |= dict.fromkeys([-0.5, 0.5, None], "Stable")
    assert (
        evaluate_expression(spark, scores.trend_direction("value"), expected, "double")
        == expected
    )


def test_reporting_date_defaults_to_today_in_utc():
    before = datetime.now(timezone.utc).date()
    assert before <= dates.reporting_date() <= datetime.now(timezone.utc).date()
    assert dates.reporting_date(AS_OF) == AS_OF


def test_score_change_is_rounded_from_exact_difference(spark):
    rng = random.Random(0)

    def generate_weighted_scores():
        return [
            (rng.randint(100, 1000), rng.choice([1, 1, 2, 10**12])) for _ in range(2)
        ]

    def weighted_mean(weighted_scores):
        return Fraction(
            sum(s * weight for s, weight in weighted_scores),
            sum(w for _, w in weighted_scores),
        )

    cases = [
        (generate_weighted_scores(), generate_weighted_scores()) for _ in range(400)
    ]
    # A difference just under half a hundredth, which floating point would treat as an exact rounding tie.
    cases.append(([(500, 10**12 + 1), (501, 10**12)], [(500, 1)]))
    differences = [
        weighted_mean(current) - weighted_mean(previous) for current, previous in cases
    ]
    assert sum(difference.denominator == 2 for difference in differences) > 20

    rows = [
        (case_id, is_current, hundredths / 100, weight)
        for case_id, case in enumerate(cases)
        for is_current, period_scores in zip((True, False), case)
        for hundredths, weight in period_scores
    ]
    current_sum = scores.ScoreSum("now")
    previous_sum = scores.ScoreSum("then")
    sums = make_df(
        spark, "id int, is_now boolean, risk_score double, weight long", rows
    ).groupBy("id")
    sums = sums.agg(
        *current_sum.add_up("weight", col("is_now")),
        *previous_sum.add_up("weight", ~col("is_now")),
    )
    assert [
        change
        for _, change in collect_sorted_rows(
            sums.select("id", scores.score_change(current_sum, previous_sum))
        )
    ] == [
        int(difference + Fraction(1 if difference > 0 else -1, 2)) / 100
        for difference in differences
    ]
