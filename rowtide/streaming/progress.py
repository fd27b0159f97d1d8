"""Persist progress metrics for each lake ingestion batch."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from rowtide.sinks.files import Folder
from rowtide.streaming.ingest import READ_METRICS, WRITE_METRICS

_SCHEMA = (
    "stream_id string, batch_id bigint, started_at timestamp, duration_ms bigint, "
    "records_read bigint, rows_written bigint, rows_dropped bigint, "
    "first_offset bigint, last_offset bigint, source_position string"
)
FLUSH_SECONDS = 60


class _ProgressRecorder(StreamingQueryListener):
    """Writes one JSON file per ingestion batch, since Spark retains only recent progress."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._running.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if READ_METRICS not in progress.observedMetrics:
            return
        read_metrics, write_metrics = (
            progress.observedMetrics[name] for name in (READ_METRICS, WRITE_METRICS)
        )
        entry = {
            "stream_id": str(progress.id),
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "duration_ms": progress.batchDuration,
            "rows_dropped": read_metrics.records_read - write_metrics.rows_written,
            "source_position": progress.sources[0].endOffset,
            **read_metrics.asDict(),
            **write_metrics.asDict(),
        }
        with suppress(FileExistsError):
            self._folder.publish_text(
                f"{progress.id}-{progress.batchId}.json", json.dumps(entry)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()

    def flush(self, active_run_ids: set[str]) -> None:
        """Wait for the final events of terminated queries, which are delivered asynchronously."""
        with self._changed:
            if not self._changed.wait_for(
                lambda: self._running <= active_run_ids, FLUSH_SECONDS
            ):
                raise TimeoutError(
                    f"the journal in {self._folder.uri} may lack its last batches"
                )


@contextmanager
def recording_progress(spark: SparkSession, path: str) -> Iterator[None]:
    """Record progress under `path` for every ingestion batch that runs within the context.

    Raises `TimeoutError` on exit if the final batches may not have been recorded.
    """
    folder = Folder(spark, path)
    folder.create()
    recorder = _ProgressRecorder(folder)
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        try:
            recorder.flush({query.runId for query in spark.streams.active})
        finally:
            spark.streams.removeListener(recorder)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Read the recorded metrics. `source_position` holds the source's own per-partition offsets."""
    return spark.read.schema(_SCHEMA).json(path, pathGlobFilter="*.json")
