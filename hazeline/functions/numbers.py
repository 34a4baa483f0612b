"""Numeric parsing helpers and rounding rules for published metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
# Fast path for plain decimals, which cannot overflow a double.
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,300}(?:\.\d+)?\z"
_DECIMAL_TYPE = "decimal(34, 18)"


def is_numeric_text(text: Column) -> Column:
    """Check whether the string is a decimal number within the range of a double."""
    return text.rlike(_NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < math.inf)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces. Return null for invalid input.

    Unlike a plain cast, this rejects ``NaN``, ``Infinity``, ``1e999``, ``57f`` and hexadecimal literals.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN) | is_numeric_text(text), number)


def truncate(number: Column) -> Column:
    """Truncate toward zero to an int. Return null on overflow."""
    return number.try_cast("int")


def round_whole(number: Column) -> Column:
    """Round to the nearest int, with ties toward positive infinity: -2.5 rounds to -2."""
    return F.floor(number + 0.5).try_cast("int")


def exact_difference(minuend: Column, subtrahend: Column, scale: int) -> Column:
    """Subtract using decimal arithmetic and round half away from zero: 80.05 - 80 rounds to 0.1, not 0.0."""
    return F.round(
        minuend.try_cast(_DECIMAL_TYPE) - subtrahend.try_cast(_DECIMAL_TYPE), scale
    ).cast("double")


def exact_percent(ratio: Column, scale: int) -> Column:
    """Convert a ratio to a percentage using decimal arithmetic, rounding half away from zero."""
    return F.round(ratio.try_cast(_DECIMAL_TYPE) * 100, scale).cast("double")


def congestion_pct(speed: Column, free_flow_speed: Column) -> Column:
    """Compute the percentage slowdown from free-flow speed, rounded to one decimal and clamped at zero.

    Return 0 if the free-flow speed is zero or negative, and otherwise null if either speed is null.
    """
    slowdown_pct = F.bround((1 - F.try_divide(speed, free_flow_speed)) * 100, 1)
    return F.when((free_flow_speed <= 0) | (speed >= free_flow_speed), 0.0).otherwise(
        slowdown_pct
    )
