"""Time-ordered identifiers in the UUIDv7 format (RFC 9562)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID7_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"

_TIMESTAMP_MASK = (1 << 48) - 1


def uuid7(millis: Column, *key_cols: Column) -> Column:
    """Generate a deterministic UUIDv7 from epoch milliseconds and key columns.

    The normally random bits are derived from a hash of the arguments, so task retries and
    redelivered events produce the same id and consumers can deduplicate on it.
    """
    digest = F.md5(
        F.to_json(F.array(*(col.cast("string") for col in (millis, *key_cols))))
    )
    timestamp_hex = F.lower(F.lpad(F.hex(millis.bitwiseAND(_TIMESTAMP_MASK)), 12, "0"))
    pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(
        F.concat(timestamp_hex, digest), pattern, "$1-$2-7$3-8$4-$5"
    )


def uuid7_millis(identifier: Column) -> Column:
    """Extract the epoch milliseconds from the first 48 bits of a UUIDv7."""
    timestamp_hex = F.concat(
        F.substring(identifier, 1, 8), F.substring(identifier, 10, 4)
    )
    return F.conv(timestamp_hex, 16, 10).try_cast("bigint")
