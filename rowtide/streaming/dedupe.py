"""Deduplicate streaming events, regardless of how late or how often they are delivered.

Without a watermark, Spark's streaming `dropDuplicates` keeps every key in its state store
indefinitely, and it shuffles all duplicates of an event to one task. This module deduplicates
before the shuffle and stores previously seen keys in a Parquet table. Only events at or below the
highest `lsn` seen can be redeliveries, so only those are looked up, each in its own `lsn` bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowtide.operators.changes import deduplicate_events
from rowtide.session import cached
from rowtide.sinks.versioned import VersionedTable
from rowtide.streaming.consumer import Batch, LiveTable, build_table_writer
from rowtide.streaming.memory import RangePartitionedTable

# Maximum number of candidate duplicates to broadcast; larger sets use a shuffle join.
BROADCAST_KEYS = 500_000


def build_deduplicating_writer(
    changes: DataFrame,
    keys: Sequence[str],
    table: VersionedTable,
    apply_batch: Callable[..., None],
    horizon: str | None = None,
    totals: Sequence[Column] = (),
) -> DataStreamWriter:
    """Build a writer that calls `apply_batch` to update `table` with each batch's new events.

    `apply_batch` receives those events, the `Batch`, and the value of each aggregate in `totals`
    over the events. These aggregates are computed in the same pass as the duplicate check.

    If the source guarantees a maximum delay, pass it as `horizon`, such as "7 days". A watermark
    then bounds the deduplication state, and events that arrive later than that are dropped.
    """
    event_keys = [*keys, "lsn"]

    def apply_all_events(batch_df: DataFrame, batch: Batch) -> None:
        total_values = batch_df.agg(*totals).first() if totals else ()
        apply_batch(batch_df, batch, *total_values)

    if horizon is not None:
        watermarked = changes.withWatermark("commit_time", horizon)
        return build_table_writer(
            watermarked.dropDuplicatesWithinWatermark(event_keys),
            [table],
            apply_all_events,
        )

    seen_keys = RangePartitionedTable(changes.sparkSession, f"{table.path}/seen", "lsn")

    def apply_new_events(batch_df: DataFrame, batch: Batch) -> None:
        if batch.is_in(seen_keys):
            return
        with ExitStack() as caches:
            new_events = caches.enter_context(
                cached(deduplicate_events(batch_df, keys))
            )
            may_be_duplicate = F.col("lsn") <= F.lit(seen_keys.highest())
            aggregates = [seen_keys.growth(), *totals]
            n_candidates, bucket_stats, *total_values = new_events.agg(
                F.count_if(may_be_duplicate), *aggregates
            ).first()
            if n_candidates:
                candidates = new_events.filter(may_be_duplicate).select(*event_keys)
                stored_keys = seen_keys.around(candidates)
                candidates = (
                    F.broadcast(candidates)
                    if n_candidates <= BROADCAST_KEYS
                    else candidates
                )
                duplicates = stored_keys.join(candidates, event_keys, "left_semi")
                new_events = caches.enter_context(
                    cached(new_events.join(duplicates, event_keys, "left_anti"))
                )
                bucket_stats, *total_values = new_events.agg(*aggregates).first()
            if not batch.is_in(table):
                apply_batch(new_events, batch, *total_values)
            # Commit the keys last so that a retry after a crash still treats the events as new.
            seen_keys.add(new_events.select(*event_keys), batch.receipt, bucket_stats)

    return build_table_writer(changes, [table, seen_keys], apply_new_events)


def build_live_events(
    changes: DataFrame, keys: Sequence[str], path: str, horizon: str | None = None
) -> LiveTable:
    """Build an append-only live table containing the first delivery of each event."""
    table = VersionedTable(changes.sparkSession, path)
    table.create(changes.schema)

    def append_batch(events: DataFrame, batch: Batch) -> None:
        table.append(events, batch.receipt)

    return LiveTable(
        table, build_deduplicating_writer(changes, keys, table, append_batch, horizon)
    )
