"""Numeric string parsing and exact sums of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Validate with a regex first, because Spark's casts also accept "1f", "0x1p3", "inf" and tabs.
_NUMBER_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_FINITE_NUMBER_PATTERN = rf"\A *[+-]?{_NUMBER_PATTERN} *\z"
_FLOAT_PATTERN = rf"\A *[+-]?(?:{_NUMBER_PATTERN}|Infinity|NaN) *\z"


def is_numeric(text: Column) -> Column:
    """Check for a finite number in decimal or scientific notation, allowing surrounding spaces."""
    return text.rlike(_FINITE_NUMBER_PATTERN)


def to_decimal(text: Column, data_type: DecimalType) -> Column:
    """Cast a string to decimal with HALF_UP rounding; return null if non-numeric or on overflow."""
    # Short-circuit underflow to zero: rescaling "1e-999999999" exactly would stall the task.
    underflows = F.abs(text.try_cast("double")) < 10.0 ** -(data_type.scale + 1)
    return F.when(
        is_numeric(text),
        F.when(underflows, F.lit("0")).otherwise(text).try_cast(data_type),
    )


def parse_amount(text: Column, data_type: DecimalType | DoubleType) -> Column:
    """Parse an amount string from a message, returning null if it is not numeric.

    All commas are treated as thousands separators, so "12,50" parses as 1250.
    """
    cleaned = F.replace(text, F.lit(","))
    if isinstance(data_type, DecimalType):
        return to_decimal(cleaned, data_type)
    return F.when(cleaned.rlike(_FLOAT_PATTERN), cleaned.try_cast(data_type))


def total(amount: Column | str, scale: int = 2) -> Column:
    """Return the exact sum as a maximum-precision decimal, or 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(DecimalType(38, scale))
