from __future__ import annotations

import math
import random
from datetime import date
from fractions import Fraction

import pytest

from tests.shop import create_df
from tillhouse import retail
from tillhouse.functions.numbers import parse_integer, percent
from tillhouse.functions.periods import Month, in_months, month_range
from tillhouse.functions.text import (
    LATIN_ALPHABET,
    RUSSIAN_ALPHABET,
    rotate_letters,
    with_product_labels,
)
from tillhouse.runtime.literals import create_local_df, sql_value


def evaluate(spark, expression, rows, ddl):
    return [
        row[0] for row in create_local_df(spark, rows, ddl).select(expression).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_accepts_only_sign_and_ascii_digits(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        " 007 ": 7,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "7.0",
        "1e6",
        "",
        " ",
        "+",
        "7 7",
        "7\n",
        "\t7",
        "٧",
        "7L",
        str(2**63),
        None,
    ]
    inputs = [*valid_cases, *invalid_inputs]
    actual = evaluate(spark, parse_integer("code"), zip(inputs), "code string")
    assert actual == [valid_cases.get(text) for text in inputs]


def test_percent_is_exact_across_bigint_range(spark):
    rng = random.Random(0)
    pairs = [
        (23, 80),
        (-23, 80),
        (23, -80),
        (1, 2001),
        (0, -5),
        (2**63 - 1, 1),
        (-(2**63), -1),
    ]
    pairs += [(10**15, 2 * 10**18 + 1), (10**15, 2 * 10**18)]
    pairs += [
        (rng.randint(-999, 999), rng.choice([8, 16, 80, -400, 7])) for _ in range(200)
    ]

    def expected_percent(numerator, denominator):
        ratio = Fraction(numerator, denominator)
        return Fraction(
            math.floor(abs(ratio) * 1000 + Fraction(1, 2)), 10 if ratio > 0 else -10
        )

    actual = evaluate(spark, percent("a", "b"), pairs, "a bigint, b bigint")
    assert [Fraction(value) for value in actual] == [
        expected_percent(*pair) for pair in pairs
    ]


def test_percent_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, percent("a", "b"), [(5, 0), (5, None)], "a int, b int") == [
        None,
        None,
    ]


@pytest.mark.parametrize(
    "text", ["2021", "202113", "202100", "2021-05", "202105\n", "000001", None]
)
def test_rejects_malformed_months(text):
    with pytest.raises(ValueError, match="yyyyMM"):
        Month.of(text)


def test_month_range_truncates_bounds_to_month_and_excludes_end():
    months = month_range(date(2021, 11, 17), date(2022, 2, 9))
    assert [str(month) for month in months] == ["202111", "202112", "202201"]
    assert month_range(date(2021, 5, 1), date(2021, 5, 31)) == []
    assert Month.of("202101").shift(-3).start == date(2020, 10, 1)


def test_in_months_excludes_gaps_between_listed_months(spark):
    dates = [
        date(2021, 1, 31),
        date(2021, 2, 1),
        date(2021, 3, 1),
        date(2021, 4, 30),
        None,
    ]
    actual = evaluate(
        spark, in_months("d", ["202104", "202101", "202103"]), zip(dates), "d date"
    )
    assert actual == [True, False, True, True, None]


def test_rotate_letters_wraps_and_preserves_case_and_other_characters(spark):
    rows = zip(["Яблоко ёж, Zebra 7", "", None])
    df = create_local_df(spark, rows, "t string")
    rotated = df.select(
        rotate_letters("t", RUSSIAN_ALPHABET, 1),
        rotate_letters("t", LATIN_ALPHABET, 29),
    ).collect()
    assert rotated == [
        ("Авмплп ёз, Zebra 7", "Яблоко ёж, Cheud 7"),
        ("", ""),
        (None, None),
    ]


@pytest.mark.parametrize("step", [0, 5, 32, -70])
def test_rotate_letters_round_trips(spark, step):
    text = RUSSIAN_ALPHABET + RUSSIAN_ALPHABET.upper() + "ёЁ é 🌿"
    round_trip = rotate_letters(
        rotate_letters("t", RUSSIAN_ALPHABET, step), RUSSIAN_ALPHABET, -step
    )
    assert evaluate(spark, round_trip, [(text,)], "t string") == [text]


def test_product_labels_use_full_unicode_case_mapping(spark):
    products = create_df(
        spark, [(1, None, None, "ßя", None, 'ΟΔΟΣ; "A"')], retail.PRODUCTS
    )
    labelled = with_product_labels(products).first()
    assert (labelled.label, labelled.search_name) == ('SSЯ-1: ΟΔΟΣ, "A"', "οδος; a")


@pytest.mark.parametrize("value", ["it's", "a\\'b\\", "", -5, date(2021, 5, 1)])
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {sql_value(value)}").first()[0] == value
