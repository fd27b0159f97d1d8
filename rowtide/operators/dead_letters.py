"""Dead-letter handling: quarantine invalid messages and replay those with repairable envelopes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import is_json_object, json_string_content
from rowtide.operators.envelope import decode, is_rejected, is_valid_change, key_columns
from rowtide.sinks.folders import write_folder
from rowtide.sources.change_log import RECORD_COLUMNS, filter_by_topic
from rowtide.spec import TableSpec


class DeadLetterSplit(NamedTuple):
    """Two persisted logs: valid records for consumers, and quarantined records with a `reason`."""

    accepted: DataFrame
    quarantined: DataFrame


def rejection_reason() -> Column:
    """Return the reason a decoded record was rejected, or null if it was not."""
    return F.when(is_rejected(), F.col("verdict")).alias("reason")


def _store(validated_df: DataFrame, path: str) -> DeadLetterSplit:
    """Write the `outcome=accepted` and `outcome=quarantined` partitions in a single pass."""
    outcome = F.nvl2("reason", F.lit("quarantined"), F.lit("accepted"))
    stored_df = write_folder(
        validated_df.withColumn("outcome", outcome), path, partition_by="outcome"
    )
    return DeadLetterSplit(
        stored_df.filter(F.col("outcome") == "accepted").drop("outcome", "reason"),
        stored_df.filter(F.col("outcome") == "quarantined").select(
            *RECORD_COLUMNS, "reason"
        ),
    )


def quarantine(records: DataFrame, spec: TableSpec, path: str) -> DeadLetterSplit:
    """Write a table's valid and invalid records separately, unmodified. Tombstones are skipped."""
    messages = filter_by_topic(records, spec.topic).filter(F.isnotnull("msg_value"))
    return _store(
        decode(messages, spec).select(*RECORD_COLUMNS, rejection_reason()), path
    )


def _attempt_repair() -> Column:
    """Return a struct of the applicable `repair` and repaired `value`, or null if none applies."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    is_missing_envelope = is_json_object(text) & ~F.array_contains(
        F.json_object_keys(text), "payload"
    )
    wrapped = F.concat(F.lit('{"payload":'), text, F.lit("}"))
    unquoted = json_string_content(text)

    def build_attempt(repair: str, value: Column) -> Column:
        return F.struct(
            F.lit(repair).alias("repair"), value.cast("binary").alias("value")
        )

    return F.when(is_missing_envelope, build_attempt("wrap", wrapped)).when(
        unquoted.isNotNull(), build_attempt("unquote", unquoted)
    )


def replay(records: DataFrame, spec: TableSpec, path: str) -> DeadLetterSplit:
    """Repair invalid records from a log or quarantine, writing unrecoverable ones separately.

    `wrap` adds a missing envelope; `unquote` decodes a double-encoded message. A repair is kept
    only if the result is valid. Accepted records contain the repaired value, `repair`, the key
    columns, `op` and `lsn`. The rest keep their original bytes and rejection reason.
    """
    rejected_df = decode(filter_by_topic(records, spec.topic), spec).filter(
        is_rejected()
    )
    repair_attempts = rejected_df.select(
        *RECORD_COLUMNS, rejection_reason(), _attempt_repair().alias("attempt")
    ).withColumns({"original": F.col("msg_value"), "msg_value": F.col("attempt.value")})
    validated_df = decode(repair_attempts, spec).withColumns(
        {
            "msg_value": F.when(is_valid_change(), F.col("msg_value")).otherwise(
                F.col("original")
            ),
            "reason": F.when(~is_valid_change(), F.col("reason")),
        }
    )
    columns = [
        *RECORD_COLUMNS,
        "reason",
        "attempt.repair",
        *key_columns(spec),
        "op",
        "lsn",
    ]
    return _store(validated_df.select(*columns), path)
