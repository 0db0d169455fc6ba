"""Parsing and exact aggregation of monetary amounts, quantities and counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import null_if_empty, stripped

MONEY_SCALE, QUANTITY_SCALE = 2, 3
MONEY_TYPE = f"decimal(18,{MONEY_SCALE})"
QUANTITY_TYPE = f"decimal(18,{QUANTITY_SCALE})"

_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
# Group 1 is passed to Spark's cast. It excludes a sign before "nan", which the cast rejects.
_NUMBER_PATTERN = (
    rf"(?i)\A(?:[+-](?=nan))?([+-]?(?:{_DECIMAL_PATTERN}|inf|infinity)|nan)\z"
)


def typed_number(text: Column | str) -> Column:
    """Parse a manually entered number such as ``1 234,56`` as a double; return null if invalid.

    The pattern prevents Spark's cast from accepting Java literals such as ``80d``.
    """
    normalized = F.translate(stripped(text), ", \N{NO-BREAK SPACE}", ".")
    number = F.translate(F.regexp_extract(normalized, _NUMBER_PATTERN, 1), "_", "")
    return null_if_empty(number).cast("double")


def decimal_or_zero(text: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half up; return 0 if null or empty, and null if invalid."""
    return F.coalesce(null_if_empty(text), F.lit("0")).try_cast(decimal_type)


def whole_count(text: Column) -> Column:
    """Parse a count, truncating toward zero; return 0 if null or empty, and null if invalid."""
    return decimal_or_zero(text, "decimal(38,18)").try_cast("bigint")


def leading_number(text: Column) -> Column:
    """Parse the leading digits as an int; return 0 if there are none, and null on overflow."""
    digits = F.regexp_extract(stripped(text), r"\A[0-9]*", 0)
    return F.concat(F.lit("0"), digits).try_cast("int")


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def decimal_sum(amount: Column | str, scale: int) -> Column:
    """Sum decimals with ``scale`` places exactly as decimal(18, scale); null if all are null.

    Values are summed as unscaled longs, which is several times faster than Spark's sum of
    high-precision decimals. Conversion through a double is exact for up to 15 digits.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    unscaled_double = amount.cast("double") * 10**scale
    unscaled_long = F.when(
        F.abs(unscaled_double) < 1e15, F.rint(unscaled_double).cast("bigint")
    ).otherwise((amount * 10**scale).cast("bigint"))
    return (F.sum(unscaled_long) * Decimal(1).scaleb(-scale)).cast(
        f"decimal(18,{scale})"
    )


def sum_money(amount: Column | str) -> Column:
    """Sum ``amount`` as money, treating nulls as 0."""
    return zero_if_null(decimal_sum(amount, MONEY_SCALE))


def sum_quantity(amount: Column | str) -> Column:
    """Sum ``amount`` as a quantity, treating nulls as 0."""
    return zero_if_null(decimal_sum(amount, QUANTITY_SCALE))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
