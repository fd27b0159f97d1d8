"""CDC producer: convert table snapshots to change events and encode them as log records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowtide.functions.json_text import to_compact_json
from rowtide.functions.wire import to_wire
from rowtide.operators.changes import (
    DELETE,
    INSERT,
    SNAPSHOT_READ,
    UPDATE,
    deduplicate_events,
    has_op,
)
from rowtide.operators.ordered import SlicedWindow, sum_before
from rowtide.spec import Field, TableSpec


def to_snapshot_reads(snapshot_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert each row to a snapshot read event. Values that cannot be cast become null."""

    def cast_fields(fields: Sequence[Field]) -> list[Column]:
        return [F.col(f.name).try_cast(f.data_type).alias(f.name) for f in fields]

    image = F.struct(*cast_fields(spec.value_fields))
    return snapshot_df.select(
        *cast_fields(spec.key_fields),
        F.lit(SNAPSHOT_READ).alias("op"),
        F.when(F.lit(False), image).alias("before_row"),
        image.alias("after_row"),
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots, with before and after images.

    Unlike log-based CDC, this captures only the net change to each row.
    """
    image = F.struct(*(name for name in new_df.columns if name not in keys))
    joined_df = old_df.select(*keys, image.alias("before_row")).join(
        new_df.select(*keys, image.alias("after_row")), list(keys), "full"
    )
    before = F.col("before_row")
    after = F.col("after_row")
    op = F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *keys, op.alias("op"), before, after
    )


def _encode_row_image(image: Column, spec: TableSpec) -> Column:
    fields = [
        to_wire(
            F.col(f.name) if f.name in spec.keys else image[f.name], f.data_type
        ).alias(f.name)
        for f in spec.fields
    ]
    return F.when(image.isNotNull(), F.struct(*fields))


def _encode_message(*fields: Column) -> Column:
    return to_compact_json(F.struct(F.struct(*fields).alias("payload")))


def encode_changes(
    changes: DataFrame, spec: TableSpec, source_metadata: Sequence[Column] = ()
) -> DataFrame:
    """Add `topic`, JSON-encoded `msg_key` and `msg_value`, and a `tombstone` row for each delete.

    Messages include a source position only if the input has an `lsn` column, which plain snapshot
    reads lack. `source_metadata` supplies additional fields for the `source` struct.
    """
    source = [F.lit(spec.schema).alias("schema"), F.lit(spec.name).alias("table")]
    if "lsn" in changes.columns:
        source += [F.col("lsn"), F.unix_millis("commit_time").alias("ts_ms")]
    key = _encode_message(
        *(to_wire(F.col(f.name), f.data_type).alias(f.name) for f in spec.key_fields)
    )
    value = _encode_message(
        _encode_row_image(F.col("before_row"), spec).alias("before"),
        _encode_row_image(F.col("after_row"), spec).alias("after"),
        F.struct(*source, *source_metadata).alias("source"),
        F.col("op"),
    )
    tombstone_flags = F.when(has_op(DELETE), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    record_cols = {
        "topic": F.lit(spec.topic),
        "msg_key": key,
        "msg_value": F.when(~F.col("tombstone"), value),
    }
    return changes.withColumn("tombstone", F.explode(tombstone_flags)).withColumns(
        record_cols
    )


def records_per_event() -> Column:
    """Return the number of offsets an event uses: 2 for a delete and its tombstone, otherwise 1."""
    return F.when(has_op(DELETE), 2).otherwise(1)


def build_ordered_records(
    events: DataFrame,
    spec: TableSpec,
    first_offset: int = 0,
    spread_like: DataFrame | None = None,
    n_events: int | None = None,
) -> DataFrame:
    """Encode deduplicated events as a single-partition log, ordered by `lsn` and then by key.

    Offsets are contiguous. They are computed as a running total over slices of the log, so no
    single task processes all of it. `spread_like` is a DataFrame with roughly the same rows that
    is cheaper to compute slice boundaries from. Pass `n_events`, if known, to avoid a count.
    """
    sort_keys = {}
    for key in spec.key_fields:
        is_integral = isinstance(key.data_type, IntegralType)
        sort_keys[f"_by_{key.name}"] = (
            F.col(key.name) if is_integral else F.xxhash64(key.name)
        )
    fit_df = events if spread_like is None else spread_like
    window = SlicedWindow.fit(
        fit_df.withColumns(sort_keys), [], ["lsn", *sort_keys], n_rows=n_events
    )
    numbered_df = window.scan(
        events.withColumns(sort_keys), n_before=sum_before(records_per_event())
    )
    metadata_aliases = {"tx_id": "txId", "in_snapshot": "snapshot"}
    metadata = [
        F.col(name).alias(alias)
        for name, alias in metadata_aliases.items()
        if name in events.columns
    ]
    return encode_changes(
        numbered_df, spec, [F.lit(spec.database).alias("db"), *metadata]
    ).select(
        "topic",
        F.lit(0).alias("log_partition"),
        (first_offset + F.col("n_before") + F.col("tombstone").cast("int")).alias(
            "log_offset"
        ),
        F.col("commit_time").alias("log_time"),
        F.col("msg_key").cast("binary"),
        F.col("msg_value").cast("binary"),
    )


def build_snapshot_events(
    snapshot_df: DataFrame, spec: TableSpec, taken_at: datetime, lsn: int
) -> DataFrame:
    """Convert a snapshot to read events stamped with the database time and LSN of the snapshot."""
    position = {"lsn": F.lit(lsn).cast("bigint"), "commit_time": F.lit(taken_at)}
    return to_snapshot_reads(snapshot_df, spec).withColumns(
        {**position, "in_snapshot": F.lit(True)}
    )


def build_initial_log(
    snapshot_df: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    taken_at: datetime,
    snapshot_lsn: int | None = None,
) -> DataFrame:
    """Build a single-partition log: the snapshot by key, then subsequent changes in LSN order.

    `snapshot_lsn` defaults to the LSN just before the first subsequent change.
    """
    later_changes = changes.filter(F.col("commit_time") >= taken_at).withColumn(
        "in_snapshot", F.lit(False)
    )
    if snapshot_lsn is None:
        snapshot_lsn = later_changes.agg(F.zeroifnull(F.min("lsn") - 1)).first()[0]
    snapshot_events = build_snapshot_events(snapshot_df, spec, taken_at, snapshot_lsn)
    events = snapshot_events.unionByName(
        deduplicate_events(later_changes, spec.keys), allowMissingColumns=True
    )
    events_with_duplicates = snapshot_events.unionByName(
        later_changes, allowMissingColumns=True
    )
    return build_ordered_records(events, spec, spread_like=events_with_duplicates)
