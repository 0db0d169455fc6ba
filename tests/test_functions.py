"""Tests for column-level parsing and normalization functions."""

import math
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillbook.functions import identifiers, numbers, text, times

NBSP = "\N{NO-BREAK SPACE}"
NARROW_NBSP = "\N{NARROW NO-BREAK SPACE}"
MARCH_5 = date(2024, 3, 5)

# The phone numbers and email addresses are synthetic test data.
CASES = {
    times.dotted_day: {
        **dict.fromkeys(["05.03.2024", "5.3.2024", "05.03.24"], MARCH_5),
        "05.03.69": date(1969, 3, 5),
        "05.03.68": date(2068, 3, 5),
        "29.02.24": date(2024, 2, 29),
        "1.1.0024": date(24, 1, 1),
        **dict.fromkeys(
            ["31.02.2024", "005.3.2024", "05.03.12024", "05.03.024", "5.3.4"]
        ),
        **dict.fromkeys(
            ["00.01.2024", "1.1.0000", "2024-03-05", "5.3.2024\n", "", None]
        ),
    },
    times.iso_day: {
        **dict.fromkeys(["2024-03-05", "2024-03-05T23:00:00", "2024-03-05x"], MARCH_5),
        **dict.fromkeys(["2024", "2024-3-5", " 2024-03-05", "2024-02-30", "", None]),
    },
    times.iso_time: {
        "2024-03-05T10:11:12.125": datetime(2024, 3, 5, 10, 11, 12, 125000),
        "2024-09-29T03:00:00": datetime(2024, 9, 29, 3),
        **dict.fromkeys(["2024", "10:11:12", "now", "2024-03-05T25:00:00", "", None]),
    },
    numbers.typed_number: {
        "1 234,56": 1234.56,
        f"1{NBSP}234,5": 1234.5,
        **dict.fromkeys(["1_000", "1e3", "1E+3", "+1000", "1000.", "\t1000\n"], 1000),
        ",5": 0.5,
        "-5": -5,
        **dict.fromkeys(["inf", "+INFINITY", "1e999"], math.inf),
        "-Infinity": -math.inf,
        **dict.fromkeys(
            [f"1{NARROW_NBSP}234", "1,234,567", "1__0", "_1", "1_", "12d", "12f"]
        ),
        **dict.fromkeys(["0x1p3", "12%", ".", "-", "e5", "+-nan", "", None]),
    },
    numbers.leading_number: {
        **dict.fromkeys(["10", "10 всего", f"{NBSP}10", "10:15", "00010"], 10),
        **dict.fromkeys(["x9", "-3", ""], 0),
        **dict.fromkeys(["99999999999", None]),
    },
    numbers.whole_count: {
        "3.9": 3,
        "-3.9": -3,
        "1e1": 10,
        "": 0,
        None: 0,
        "3d": None,
        "nan": None,
    },
    text.stripped: {f"\t a b{NBSP}\N{IDEOGRAPHIC SPACE}": "a b", " \n": "", None: None},
    identifiers.customer_number: {
        **dict.fromkeys(
            ["+70001234567", "8 (000) 123-45-67", "0001234567"], "0001234567"
        ),
        **dict.fromkeys(["+70000000000", "123456789", "٠١٢٣٤٥٦٧٨٩", None]),
    },
    identifiers.email_address: {
        " ЯA@MAIL.example ": "Яa@mail.example",
        "none": None,
        None: None,
    },
    identifiers.canonical_product_number: {
        " 00810 ": "810",
        "0 07": " 07",
        "000": "",
        None: None,
    },
}


def evaluate(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"text": pa.array(inputs, pa.string())}))
    return dict(df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    assert evaluate(spark, function, list(CASES[function])) == CASES[function]


def test_number_parsing_matches_python_float_for_short_strings(spark):
    inputs = [
        "".join(chars)
        for length in range(7)
        for chars in product("17._e-", repeat=length)
    ]
    expected = dict.fromkeys(inputs)
    for candidate in inputs:
        with suppress(ValueError):
            expected[candidate] = float(candidate)
    assert evaluate(spark, numbers.typed_number, inputs) == expected


def test_parses_signed_nan(spark):
    parsed = evaluate(spark, numbers.typed_number, ["nan", "-NaN", "+nan"])
    assert all(map(math.isnan, parsed.values()))


def test_money_parsing_rounds_half_away_from_zero(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100.00",
        "": "0.00",
        "1e16": "None",
    }
    parsed = evaluate(
        spark, lambda c: numbers.decimal_or_zero(c, numbers.MONEY_TYPE), list(cases)
    )
    assert {raw: str(value) for raw, value in parsed.items()} == cases


@pytest.mark.parametrize("scale", [2, 3])
def test_decimal_sums_are_exact_at_every_magnitude(spark, scale):
    rng = Random(scale)
    amounts = {
        n: [Decimal(rng.randrange(-(10**n), 10**n)).scaleb(-scale) for _ in range(9)]
        for n in range(1, 18)
    }
    amounts[18] = [Decimal(10**18 - 1).scaleb(-scale), Decimal(-3).scaleb(-scale)]
    rows = [
        (digits, amount) for digits in amounts for amount in [*amounts[digits], None]
    ]
    sums_df = (
        spark.createDataFrame(
            [*rows, (0, None)], f"digits int, amount decimal(18,{scale})"
        )
        .groupBy("digits")
        .agg(numbers.decimal_sum("amount", scale))
    )
    assert dict(sums_df.collect()) == {0: None} | {
        digits: sum(amounts[digits]) for digits in amounts
    }
