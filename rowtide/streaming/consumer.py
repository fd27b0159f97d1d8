"""Run streaming queries and apply each micro-batch to its target tables exactly once.

The other modules in this package define a stream as a `DataStreamWriter`; a `Consumer` runs it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.operators.compaction import compact
from rowtide.session import apply_default_settings, setting
from rowtide.sinks.versioned import CommitMetadata, VersionedTable

IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"
BATCHES_PER_COMPACTION = 100

_STREAM_ID_PROPERTY = "sql.streaming.queryId"

# Logical plan nodes that are known to be stateless and to report no metrics.
_STATELESS_PLAN_NODES = {
    "StreamingRelation",
    "StreamingRelationV2",
    "Project",
    "Filter",
    "Generate",
}


@dataclass(frozen=True)
class Consumer:
    """Runs a streaming query, resuming from `checkpoint` on every start."""

    checkpoint: str

    def start(
        self,
        writer: DataStreamWriter,
        interval: str | None = IMMEDIATE_TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Trigger a batch every `interval` until stopped. If `None`, stop after available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self, writer: DataStreamWriter) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(writer, interval=None).awaitTermination()


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch. After a crash, Spark replays the same `number` with the same rows.

    `stream` is the query ID stored in the checkpoint, so a new checkpoint means a new stream.
    """

    stream: str
    number: int

    @property
    def receipt(self) -> CommitMetadata:
        """The commit metadata to write with the batch's output, used to detect replays."""
        return {f"last_batch:{self.stream}": self.number}

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether this batch has already been committed to `table`."""
        metadata = table.version().notes
        return all(
            metadata.get(key, -1) >= batch_id for key, batch_id in self.receipt.items()
        )

    def append_once(self, table: VersionedTable, df: DataFrame) -> None:
        """Append the batch's rows, unless an earlier attempt already committed them."""
        if not self.is_in(table):
            table.append(df, self.receipt)


class LiveTable[Table](NamedTuple):
    """A table and the stream writer that keeps it up to date."""

    table: Table
    writer: DataStreamWriter


def build_table_writer(
    stream: DataFrame,
    tables: Sequence[VersionedTable],
    apply_batch: Callable[[DataFrame, Batch], None],
    batches_per_compaction: int | None = BATCHES_PER_COMPACTION,
) -> DataStreamWriter:
    """Build an idempotent `foreachBatch` writer for `tables`.

    `apply_batch` must update the tables and commit `Batch.receipt` to each. A batch already
    committed to every table is skipped, and is read only if the stream may be stateful or report
    metrics. As the tables' only writer, the stream also periodically compacts their small files,
    unless `batches_per_compaction` is `None`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = Batch(
            spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY), batch_id
        )
        # Stateful streams disable adaptive execution, but these batch jobs need it to handle skew.
        with setting(spark, "spark.sql.adaptive.enabled", "true"):
            if not all(map(batch.is_in, tables)):
                apply_batch(batch_df, batch)
            elif not _get_plan_node_types(stream) <= _STATELESS_PLAN_NODES:
                # Consume the skipped batch so that Spark updates the query's state and metrics.
                batch_df.write.format("noop").mode("append").save()
        if batches_per_compaction and (batch_id + 1) % batches_per_compaction == 0:
            for table in tables:
                compact(table)

    apply_default_settings(stream.sparkSession)
    return stream.writeStream.foreachBatch(process_batch)


def _get_plan_node_types(stream: DataFrame) -> set[str]:
    """Return the node types in a stream's analyzed logical plan."""
    node_types = set()
    stack = [stream._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        node_types.add(node.nodeName())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return node_types
