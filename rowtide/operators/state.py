"""Reconstruction of table state from change events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.changes import (
    DELETE,
    UPDATE,
    first_per_key,
    has_op,
    last_per_key,
)
from rowtide.operators.envelope import AFTER_IMAGE_ONLY, decode_valid_changes
from rowtide.sources.change_log import POSITION_COLUMNS
from rowtide.spec import TableSpec


def latest_versions(
    changes: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each key by `lsn`, with its `lsn` and a `deleted` flag.

    Deleted keys have null values. Duplicate and out-of-order events do not affect the result.
    `tiebreak` lists the columns used to choose between conflicting deliveries of the same event.
    """
    is_deleted = has_op(DELETE)
    after_image = F.when(~is_deleted, F.col("after_row")).alias("after_row")
    versions = changes.select(
        *keys, after_image, "lsn", is_deleted.alias("deleted"), *tiebreak
    )
    latest = last_per_key(versions, keys, ["lsn", *tiebreak])
    return latest.select(*keys, "after_row.*", "lsn", "deleted", *tiebreak)


def get_current_state(
    changes: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that exist after applying all changes, each with its latest `lsn`."""
    latest = latest_versions(changes, keys, tiebreak)
    return latest.filter(~F.col("deleted")).drop("deleted", *tiebreak)


def build_replica_from_log(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebuild a captured table's current rows from the valid records of a raw change log."""
    return get_current_state(
        decode_valid_changes(records, spec, AFTER_IMAGE_ONLY),
        spec.keys,
        POSITION_COLUMNS,
    )


def get_deleted_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose latest change is a delete."""
    latest = changes.groupBy(*keys).agg(
        F.max_by(has_op(DELETE), "lsn").alias("deleted")
    )
    return latest.filter("deleted").select(*keys)


def get_states_as_of(
    changes: DataFrame, keys: Sequence[str], timestamps: Sequence[datetime | None]
) -> DataFrame:
    """Return the table state just before each timestamp, identified by the `as_of` column.

    A timestamp of `None` gives the state after all changes. All states are computed in a single
    aggregation, so the changes are read and shuffled once.
    """

    def get_state_before(timestamp: datetime | None) -> Column:
        as_of = F.lit(timestamp).cast("timestamp")
        state = F.struct(as_of.alias("as_of"), "lsn", "op", "after_row")
        is_committed = as_of.isNull() | (F.col("commit_time") < as_of)
        return F.max_by(state, F.when(is_committed, F.col("lsn")))

    states = changes.groupBy(*keys).agg(
        F.array(*map(get_state_before, timestamps)).alias("states")
    )
    existing = states.select(*keys, F.inline("states")).filter(~has_op(DELETE))
    return existing.select("as_of", *keys, "lsn", "after_row.*")


def roll_back_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Roll back changes already applied to a table. `rewound` flags the restored rows.

    Only each key's first change matters: its before image is the original row, unless that change
    inserted the row.
    """
    first_changes = first_per_key(
        changes.select(*keys, "lsn", "op", "before_row"), keys, ["lsn"]
    )
    values = F.struct(*(name for name in table.columns if name not in keys))
    joined = table.select(*keys, values.alias("stored")).join(
        first_changes, list(keys), "full"
    )
    has_change = F.isnotnull("op")
    return (
        joined.filter(~has_change | has_op(UPDATE, DELETE))
        .withColumn(
            "row", F.when(has_change, F.col("before_row")).otherwise(F.col("stored"))
        )
        .select(*keys, "row.*", has_change.alias("rewound"))
    )
