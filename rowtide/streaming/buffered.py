"""Merge-on-read tables whose per-batch write cost depends on batch size, not table size."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowtide.operators.compaction import compact
from rowtide.operators.merge import AffectedFiles, filter_by_key_ranges
from rowtide.session import cached
from rowtide.sinks.versioned import VersionedTable
from rowtide.streaming.consumer import BATCHES_PER_COMPACTION, Batch, build_table_writer

BATCHES_PER_FOLD = 50


class BufferedTable(ABC):
    """A large base table, `main`, with a small write buffer, `recent`, that batches append to.

    Reads merge the two, and the buffer is periodically merged into the affected files of `main`.
    The merge is idempotent, so it can safely be interrupted at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        cluster_by: Sequence[str],
    ) -> None:
        self.keys = keys
        self.main = VersionedTable(spark, f"{path}/main", cluster_by=cluster_by)
        self.recent = VersionedTable(spark, f"{path}/recent")

    @abstractmethod
    def concerned(self, stored: DataFrame, buffered: DataFrame, how: str) -> DataFrame:
        """Return stored rows that `buffered` may change (`left_semi`) or the rest (`left_anti`)."""

    @abstractmethod
    def resolve(self, rows: DataFrame) -> DataFrame:
        """Merge buffered rows and the stored rows they affect into their final state."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        # `fold` clears `recent` last, so reading it first cannot miss rows.
        recent_version = self.recent.version()
        main_version = self.main.version()
        if not recent_version.paths:
            return self.main.read(main_version)
        if not main_version.paths:
            return self.resolve(self.recent.read(recent_version))
        return self._combine(
            self.main.read(main_version), self.recent.read(recent_version)
        )

    def fold(self) -> None:
        """Merge the buffer into `main` and clear it. Only the table's writer may call this."""
        version = self.recent.version()
        buffered = self.recent.read(version)

        def filter_affected(stored: DataFrame) -> DataFrame:
            return self.concerned(
                filter_by_key_ranges(stored, buffered, self.keys[0]),
                buffered,
                "left_semi",
            )

        affected_files = AffectedFiles(self.main, filter_affected)
        with cached(self._combine(affected_files.rows, buffered)) as merged:
            affected_files.replace_with(merged)
        self.recent.publish(replace(version, paths=()))

    def writer(
        self, stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Build a writer that applies `reduce_batch` to each batch and appends the result."""

        def append_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.recent.append(reduce_batch(batch_df), batch.receipt)
            if (batch.number + 1) % BATCHES_PER_FOLD == 0:
                self.fold()
            if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
                compact(self.main)

        schema = reduce_batch(stream).schema
        self.main.create(schema)
        self.recent.create(schema)
        return build_table_writer(
            stream, [self.recent], append_batch, batches_per_compaction=None
        )

    def _combine(self, stored: DataFrame, buffered: DataFrame) -> DataFrame:
        changed = self.resolve(
            self.concerned(stored, buffered, "left_semi").unionByName(buffered)
        )
        return self.concerned(stored, buffered, "left_anti").unionByName(changed)
