"""Append-only lake table of row versions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowtide.operators.compaction import TARGET_BYTES, compact
from rowtide.sinks.delta import DeltaLake
from rowtide.sinks.versioned import (
    INCLUDED_APPENDS_KEY,
    CommitMetadata,
    Version,
    VersionedTable,
)
from rowtide.streaming.consumer import Batch, build_table_writer

# Callbacks to run after each commit, keyed by session and lake path.
_CHANGE_LISTENERS: dict[tuple[SparkSession, str], dict[str, Callable[[], None]]] = (
    defaultdict(dict)
)


class Lake(VersionedTable):
    """A table that ingestion appends to while compaction and purges rewrite it.

    Ingestion commits to a separate append log, so appends and rewrites never conflict over a
    version number. Each version records how many appends it includes, and readers add the later
    ones. Neither manifest retains replaced files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._landings = VersionedTable(spark, f"{self.path}/landings")

    def version(self, number: int | None = None) -> Version:
        """Return a version (default: latest), including all appends made before the next one."""
        # Read the append log first: it drops a directory only after a table version includes it.
        append_log = self._landings.version()
        latest_number = self._latest_number()
        version = self._stored(latest_number if number is None else number)
        if version.number < latest_number:
            append_log = self._landings.version(
                self._held(self._stored(version.number + 1))
            )
        included = {INCLUDED_APPENDS_KEY: max(append_log.number, self._held(version))}
        paths = [*version.paths, *self._landed_after(version, append_log)]
        return replace(
            version,
            paths=paths,
            notes={**version.notes, **append_log.notes, **included},
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch exactly once."""

        def append_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._commit_landing(self.write_files(batch_df), batch.receipt)

        self._declare_columns(df)
        return build_table_writer(df, [self], append_batch, batches_per_compaction=None)

    def land(self, df: DataFrame) -> None:
        """Append a batch DataFrame, one file per task. Only one job or stream may append at once."""
        self._declare_columns(df)
        self._commit_landing(self.write_files(df))

    def compact(self, target_bytes: int | None = None) -> int:
        """Compact small files and return the number of files replaced."""
        return compact(self, target_bytes or TARGET_BYTES)

    def follow(self, name: str, on_change: Callable[[], None]) -> None:
        """Register a listener for this session's commits to the lake, at most one per `name`."""
        _CHANGE_LISTENERS[self.spark, self.path][name] = on_change

    def publish(
        self, staged: Version, metadata: CommitMetadata | None = None
    ) -> Version:
        """Commit a staged version and notify the change listeners."""
        version = super().publish(staged, metadata)
        self._tell_followers()
        return version

    def stage_all(self, base: Version, df: DataFrame) -> Version:
        """Reject full rewrites, which would miss concurrently appended rows."""
        raise TypeError("a lake is changed file by file, never as a whole")

    def _held(self, version: Version) -> int:
        if version.number and INCLUDED_APPENDS_KEY not in version.notes:
            raise TypeError(f"{self.path} is not a lake")
        return version.notes.get(INCLUDED_APPENDS_KEY, 0)

    def _landed_after(self, version: Version, append_log: Version) -> list[str]:
        n_pending = append_log.number - self._held(version)
        return list(append_log.paths[len(append_log.paths) - n_pending :])

    def _commit_landing(
        self, new_paths: list[str], metadata: CommitMetadata | None = None
    ) -> None:
        append_log = self._landings.version()
        pending_paths = self._landed_after(
            self._stored(self._latest_number()), append_log
        )
        self._landings.publish(
            replace(append_log, paths=[*pending_paths, *new_paths]), metadata
        )
        self._tell_followers()

    def _tell_followers(self) -> None:
        for on_change in list(
            _CHANGE_LISTENERS.get((self.spark, self.path), {}).values()
        ):
            on_change()

    def _declare_columns(self, df: DataFrame) -> None:
        """Add new columns to the schema before writing them, so maintenance cannot drop them.

        Existing files are not rewritten and return null for the new columns.
        """
        base = self.version()
        table_types = self._column_types(base) if base.schema else {}
        if not table_types.items() <= dict(df.dtypes).items():
            raise ValueError(
                f"{self.path} has the columns {table_types}; they can only be added to"
            )
        if len(table_types) < len(df.columns):
            self.publish(replace(base, schema=df.schema.jsonValue()))


LAKE_FORMATS = {"parquet": Lake, "delta": DeltaLake}
