"""Column expressions for parsing numeric strings and averaging without floating-point drift."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialsift.functions.columns import ColumnOrName, col

_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_WHOLE_NUMBER = r"\A *+[+-]?\d++ *+\z"
_PLAIN_COUNT = r"\A *+\d{1,9} *+\z"
_COMMA_GROUPED_COUNT = r"\A *+\d{1,3}(?:,\d{3}){1,2} *+\z"
_APPROX_COUNT = r"(?i)\A *+(?:about|approximately|approx\.?|~) *+(\d{1,9}) *+\z"
_COUNT_RANGE = r"(?i)\A *+(\d{1,9}) *+(?:-|to) *+(\d{1,9}) *+\z"

_MAX_COUNT = 10**9 - 1
_FIXED_POINT_SCALE = 10**8


def _matches(text: Column, pattern: str) -> Column:
    # Any character that can start a number sorts before ":", so one byte comparison rejects words.
    return (text < ":") & text.rlike(pattern)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, or return null.

    A sign, decimal point, exponent and surrounding spaces are allowed. ``1,200``, ``3D`` and
    ``NaN`` are rejected, although a plain cast accepts the last two.
    """
    text = col(text)
    number = text.try_cast("double")
    return F.when(_matches(text, _DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string with no decimal point or exponent as a 64-bit integer, or return null."""
    text = col(text)
    return F.when(_matches(text, _WHOLE_NUMBER), text.try_cast("bigint"))


def parse_plain_count(text: ColumnOrName) -> Column:
    """Parse a participant count written as one to nine plain digits, or return null."""
    text = col(text)
    return F.when(text.rlike(_PLAIN_COUNT), text.try_cast("int"))


def parse_exact_count(text: ColumnOrName) -> Column:
    """Parse a participant count in any exact notation, e.g. ``1,200``, ``120.0`` or ``1.5E+3``."""
    text = col(text)
    normalized = F.when(
        text.rlike(_COMMA_GROUPED_COUNT), F.replace(text, F.lit(","))
    ).otherwise(text)
    number = decimal_number(normalized)
    is_count = number.between(0, _MAX_COUNT) & (number % 1 == 0)
    return F.coalesce(parse_plain_count(text), F.when(is_count, number).try_cast("int"))


def parse_estimated_count(text: ColumnOrName) -> Column:
    """Parse an estimate (``about 60``) or range (``20-30``, floored midpoint), or return null."""
    approx_count, low, high = (
        parse_plain_count(F.regexp_extract(col(text), pattern, group))
        for pattern, group in [(_APPROX_COUNT, 1), (_COUNT_RANGE, 1), (_COUNT_RANGE, 2)]
    )
    return F.coalesce(approx_count, ((low + high) / 2).cast("int"))


def to_fixed_point(value: ColumnOrName) -> Column:
    """Convert a value to fixed point with eight decimals, so that sums are order-independent."""
    return F.rint(col(value) * _FIXED_POINT_SCALE).cast("bigint").cast("decimal(18, 0)")


def fixed_point_mean(total: Column, count: Column, digits: int) -> Column:
    """Compute the mean from a sum of ``to_fixed_point`` values, rounded half away from zero."""
    mean = F.try_divide(total.cast("decimal(28, 0)"), count) / _FIXED_POINT_SCALE
    return F.round(mean, digits).cast("double")


def rounded_mean(value: ColumnOrName, digits: int) -> Column:
    """Aggregate to a rounded mean that is deterministic regardless of partitioning or batching."""
    return fixed_point_mean(F.sum(to_fixed_point(value)), F.count(col(value)), digits)
