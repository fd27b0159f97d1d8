"""Typed change events, the input format for most operators.

A changes DataFrame has the table's key columns plus:

- `lsn`: the log sequence number, which orders the changes for each key;
- `op`: one of `OPS`;
- `commit_time`: when the source database committed the change;
- `before_row` and `after_row`: structs of the non-key columns, null where the row does not exist.

An event is identified by its key and `lsn`. Events may be duplicated, arrive late or be lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "c"
SNAPSHOT_READ = "r"
UPDATE = "u"
DELETE = "d"
OPS = (INSERT, SNAPSHOT_READ, UPDATE, DELETE)


def has_op(*ops: str) -> Column:
    """Return whether a change has one of the given operation types."""
    return F.col("op").isin(*ops)


def deduplicate_events(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate events by key and `lsn`."""
    return changes.dropDuplicates([*keys, "lsn"])


def prune_after_images(changes: DataFrame, *field_names: str) -> DataFrame:
    """Keep only the given fields in `after_row`.

    Spark cannot prune the fields of a struct that passes through an aggregate. Jobs that rebuild
    state select the fields they need up front, so the rest are neither read nor shuffled.
    """
    image = F.struct(*(F.col("after_row")[name].alias(name) for name in field_names))
    return changes.withColumn("after_row", image)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    selector: Callable[[Column, Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    # Nulls sort first inside a struct; a top-level null would make the aggregate skip the row.
    sort_key = F.struct(*order_by)
    aggregates = [expr.alias(name) for name, expr in extra_aggs.items()]
    selected_df = df.groupBy(*keys).agg(
        selector(value_struct, sort_key).alias("_picked"), *aggregates
    )
    return selected_df.select(*keys, "_picked.*", *extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, plus `extra_aggs` over all rows for that key.

    Uses an aggregate instead of a window to handle skew: with partial aggregation, even a hot key
    shuffles only one row per task.
    """
    return _select_row_per_key(df, keys, order_by, F.max_by, extra_aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`. See `last_per_key` for details."""
    return _select_row_per_key(df, keys, order_by, F.min_by, extra_aggs)
