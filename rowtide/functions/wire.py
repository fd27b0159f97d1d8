"""Wire format conversions: decimals as strings, timestamps and dates as epoch values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from rowtide.functions.amounts import parse_amount

_WIRE_TYPES = {
    TimestampType: LongType(),
    DateType: IntegerType(),
    DecimalType: StringType(),
}


def get_wire_type(data_type: DataType) -> DataType:
    """Return the type used to serialize `data_type` in messages."""
    return _WIRE_TYPES.get(type(data_type), data_type)


def to_wire(value: Column, data_type: DataType) -> Column:
    """Serialize a typed value to its wire format."""
    match data_type:
        case TimestampType():
            return F.unix_micros(value)
        case DateType():
            return F.unix_date(value)
        case DecimalType():
            return value.try_cast("string")
    return value


def from_wire(value: Column, data_type: DataType, *, exact: bool = True) -> Column:
    """Deserialize a wire value to `data_type`. If `exact` is false, parse decimals as doubles."""
    match data_type:
        case TimestampType():
            return F.timestamp_micros(value)
        case DateType():
            return F.date_from_unix_date(value)
        case DecimalType():
            return parse_amount(value, data_type if exact else DoubleType())
    return value


def to_wire_text(value: Column, data_type: DataType) -> Column:
    """Serialize a typed value to a lossless string that is independent of session settings."""
    return to_wire(value, data_type).cast("string")
