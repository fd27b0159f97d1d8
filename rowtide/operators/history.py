"""Row history: versions, field-level changes and time spent in each state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.wire import to_wire_text
from rowtide.operators.changes import DELETE, INSERT, UPDATE, deduplicate_events, has_op
from rowtide.operators.columns import all_of
from rowtide.operators.ordered import SlicedWindow, next_row, previous_row, sum_before


def build_version_history(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with a version number and validity interval per row version.

    A delete closes the previous version without creating a new one. Numbering continues if the
    key is reinserted.
    """
    events = SlicedWindow.fit(changes, keys, ["lsn"]).scan(
        changes.select(*keys, "lsn", "op", "commit_time", "after_row").distinct(),
        successor=next_row("op", "commit_time"),
        earlier_versions=sum_before((~has_op(DELETE)).cast("int")),
    )
    return events.filter(~has_op(DELETE)).select(
        *keys,
        "lsn",
        (F.col("earlier_versions") + 1).alias("version_no"),
        F.col("commit_time").alias("valid_from"),
        F.col("successor.commit_time").alias("valid_to"),
        F.isnull("successor").alias("is_current"),
        F.col("successor.op").eqNullSafe(DELETE).alias("ended_by_delete"),
        "after_row.*",
    )


def find_continuity_errors(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find events inconsistent with the previous event for their key, indicating a lost change.

    `fault` is `no_live_row` for an update or delete of a row that does not exist,
    `insert_over_live_row` for an insert of one that does, and `before_mismatch` if the before image
    differs from the previous after image.
    """
    events = SlicedWindow.fit(changes, keys, ["lsn"]).scan(
        changes.select(*keys, "lsn", "op", "before_row", "after_row").distinct(),
        previous=previous_row("lsn", "op", "after_row"),
    )
    row_exists = F.coalesce(F.col("previous.op") != DELETE, F.lit(False))
    images_match = all_of(
        F.col("before_row")[name].eqNullSafe(F.col("previous.after_row")[name])
        for name in changes.schema["after_row"].dataType.names
    )
    error_type = (
        F.when(has_op(INSERT) & row_exists, "insert_over_live_row")
        .when(has_op(UPDATE, DELETE) & ~row_exists, "no_live_row")
        .when(has_op(UPDATE, DELETE) & ~images_match, "before_mismatch")
    )
    validated_df = events.select(
        *keys,
        "lsn",
        "op",
        error_type.alias("fault"),
        F.col("previous.lsn").alias("previous_lsn"),
    )
    return validated_df.filter(F.isnotnull("fault"))


def extract_field_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed field in each update, with the old and new values as strings."""
    value_pairs = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            to_wire_text(F.col("before_row")[field.name], field.dataType).alias(
                "old_value"
            ),
            to_wire_text(F.col("after_row")[field.name], field.dataType).alias(
                "new_value"
            ),
        )
        for field in changes.schema["after_row"].dataType
    ]
    # Deduplicate last: the changed fields are much cheaper to shuffle than two full row images.
    return (
        changes.filter(has_op(UPDATE))
        .select(*keys, "lsn", "commit_time", F.inline(F.array(*value_pairs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(*keys, "lsn", "field_name", "commit_time", "old_value", "new_value")
        .distinct()
    )


def get_completed_state_intervals(
    changes: DataFrame, keys: Sequence[str], state: Column
) -> DataFrame:
    """Return one row per run of consecutive versions with the same `state`, excluding open runs.

    Each row has `from_state`, `deleted` (whether a delete ended the run), `to_state` (null if
    deleted) and the duration `length_us`.
    """
    window = SlicedWindow.fit(changes, keys, ["lsn"])
    is_delete = has_op(DELETE)
    events = changes.select(
        *keys,
        "lsn",
        F.unix_micros("commit_time").alias("micros"),
        is_delete.alias("deleted"),
        F.when(~is_delete, state).alias("state"),
    ).distinct()
    lagged_df = window.scan(
        window.sliced(events), previous=previous_row("deleted", "state")
    )
    transitions = lagged_df.filter(
        ~F.col("previous").eqNullSafe(F.struct("deleted", "state"))
    )
    intervals = window.scan(
        transitions.drop("previous"), end=next_row("deleted", "state", "micros")
    )
    return intervals.filter(~F.col("deleted") & F.isnotnull("end")).select(
        *keys,
        F.col("state").alias("from_state"),
        "end.deleted",
        F.col("end.state").alias("to_state"),
        (F.col("end.micros") - F.col("micros")).alias("length_us"),
    )


def sample_histories(
    changes: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample roughly `fraction` of the keys and return all of their events, deduplicated.

    Sampling uses a hash of the key and seed, so it is stable across runs and as the table grows.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(
        2**53
    )
    return deduplicate_events(changes.filter(normalized_hash < fraction), keys)
