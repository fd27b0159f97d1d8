"""Render notifications, import historical ones and reconcile deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, TimestampType

from rowtide.functions.identifiers import UUID7_PATTERN, uuid7, uuid7_millis
from rowtide.functions.text import Template
from rowtide.functions.times import format_utc, utc_day
from rowtide.functions.wire import from_wire
from rowtide.operators.changes import INSERT, has_op
from rowtide.operators.envelope import key_columns
from rowtide.spec import TableSpec

_FILE_NAME_PATTERN = rf"\A{UUID7_PATTERN}\.txt\z"
_YEAR_10000_MILLIS = 253_402_300_800_000


class MessageFiles(NamedTuple):
    """Valid notification files, and invalid files with the rejection reason in `problem`."""

    notifications: DataFrame
    unusable: DataFrame


def _format_if_timestamp(value: Column, data_type: DataType) -> Column:
    return format_utc(value) if isinstance(data_type, TimestampType) else value


def render_notification_body(spec: TableSpec, template: Template) -> Column:
    """Render the body from a decoded record's after image. Decimals keep their wire format."""
    values = {}
    for field in spec.fields:
        value = F.col("after")[field.name]
        if not isinstance(field.data_type, DecimalType):
            value = _format_if_timestamp(
                from_wire(value, field.data_type), field.data_type
            )
        values[field.name] = value
    return template.render(values)


def notification_id(spec: TableSpec) -> Column:
    """Build a decoded record's ID, which sorts by commit time and is stable across redeliveries."""
    return uuid7(
        F.col("commit_ms"), F.lit(spec.topic), F.col("lsn"), *key_columns(spec)
    )


def render_inserts(
    changes_df: DataFrame, keys: Sequence[str], template: Template
) -> DataFrame:
    """Return the rendered `body` and `commit_time` of each distinct insert in typed changes."""
    inserts_df = changes_df.filter(has_op(INSERT)).select(
        *keys, "lsn", "commit_time", "after_row.*"
    )
    values = {
        c.name: _format_if_timestamp(F.col(c.name), c.dataType)
        for c in inserts_df.schema
    }
    return inserts_df.distinct().select(
        "commit_time", template.render(values).alias("body")
    )


def find_delivery_discrepancies(
    expected_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    """Return bodies whose expected and written counts differ, as `lost`, `repeated` or `unexpected`."""
    tagged_df = expected_df.select("body", F.lit(True).alias("expected")).union(
        written_df.select("body", F.lit(False))
    )
    counts_df = tagged_df.groupBy("body").agg(
        F.count_if("expected").alias("n_expected"),
        F.count_if(~F.col("expected")).alias("n_written"),
    )
    n_expected = F.col("n_expected")
    n_written = F.col("n_written")
    mismatch_type = F.when(n_expected == 0, "unexpected").when(
        n_written < n_expected, "lost"
    )
    mismatches_df = counts_df.filter(n_expected != n_written)
    return mismatches_df.withColumn("finding", mismatch_type.otherwise("repeated"))


def classify_message_files(files_df: DataFrame) -> MessageFiles:
    """Split files into notifications, timestamped by their `<uuid7>.txt` name, and invalid files."""
    file_name = F.col("file_name")
    has_valid_name = file_name.rlike(_FILE_NAME_PATTERN) & (
        uuid7_millis(file_name) < _YEAR_10000_MILLIS
    )
    rejection_reason = F.when(~has_valid_name, "bad_name").when(
        F.col("body") == "", "empty"
    )
    written_at = F.timestamp_millis(uuid7_millis(file_name))
    notifications_df = files_df.filter(rejection_reason.isNull()).select(
        F.substring_index(file_name, ".", 1).alias("notification_id"),
        written_at.alias("written_at"),
        utc_day(written_at).alias("written_day"),
        "body",
    )
    invalid_df = files_df.withColumn("problem", rejection_reason).filter(
        F.isnotnull("problem")
    )
    return MessageFiles(notifications_df, invalid_df)
