"""Conversions between epoch values, timestamps and UTC calendar periods."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or datetime string as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_periods(moment: Column | str, period_micros: int) -> Column:
    """Return the number of periods since the Unix epoch, floored even for pre-1970 timestamps."""
    micros = F.unix_micros(moment)
    quotient = F.call_function("div", micros, F.lit(period_micros))
    return quotient - (micros % period_micros < 0).cast("int")


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_periods(moment, MICROS_PER_DAY).cast("int"))


def utc_month(moment: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(moment), "month")


def utc_hour_of_day(moment: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(epoch_periods(moment, MICROS_PER_HOUR), F.lit(24)).cast("int")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1_000)))


def format_utc(moment: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD hh:mm:ss` in UTC, truncated to seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(moment), epoch)
    return F.substring_index(timestamp_ntz.cast("string"), ".", 1)
