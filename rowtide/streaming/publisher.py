"""Publish a stream of typed change events to a single-partition topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowtide.operators.capture import build_ordered_records, records_per_event
from rowtide.sinks.topics import BrokerTopic, StoredTopic
from rowtide.spec import TableSpec
from rowtide.streaming.consumer import Batch
from rowtide.streaming.dedupe import build_deduplicating_writer

_NEXT_OFFSET = "next_offset"


def build_publisher_writer(
    changes: DataFrame, spec: TableSpec, topic: StoredTopic | BrokerTopic
) -> DataStreamWriter:
    """Build a writer that publishes each batch's new events in `lsn` order.

    Each delete is followed by a tombstone. Offsets are contiguous across batches and restarts.
    """

    def publish_batch(
        events: DataFrame, batch: Batch, n_events: int, n_records: int | None
    ) -> None:
        start_offset = topic.journal.version().notes.get(_NEXT_OFFSET, 0)
        if n_records:
            metadata = {**batch.receipt, _NEXT_OFFSET: start_offset + n_records}
            topic.append(
                build_ordered_records(events, spec, start_offset, n_events=n_events),
                metadata,
            )

    totals = [F.count("*"), F.sum(records_per_event())]
    return build_deduplicating_writer(
        changes, spec.keys, topic.journal, publish_batch, totals=totals
    )
