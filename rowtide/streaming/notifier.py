"""Write notifications for insert events to an outbox table. Sending is handled downstream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions.text import Template
from rowtide.operators.changes import INSERT, has_op
from rowtide.operators.dead_letters import rejection_reason
from rowtide.operators.envelope import (
    AFTER_IMAGE_ONLY,
    decode,
    is_rejected,
    is_valid_change,
    key_columns,
)
from rowtide.operators.log_audit import get_committed_offsets
from rowtide.operators.notifications import render_notification_body, notification_id
from rowtide.session import cached
from rowtide.sinks.texts import TextOutbox
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.change_log import POSITION_COLUMNS, RECORD_COLUMNS, filter_by_topic
from rowtide.spec import TableSpec
from rowtide.streaming.consumer import Batch, build_table_writer


class Notifier:
    """Writes a notification per valid insert to `outbox`, and invalid records to `quarantine`.

    Both tables are stored under `path`. Snapshot reads, updates, deletes and tombstones produce no
    notifications. If `texts` is set, each batch's notifications are also written there as text files.
    """

    def __init__(
        self,
        records: DataFrame,
        spec: TableSpec,
        template: Template,
        path: str,
        texts: TextOutbox | None = None,
    ) -> None:
        self._texts = texts
        self.outbox = VersionedTable(records.sparkSession, f"{path}/outbox")
        self.quarantine = VersionedTable(records.sparkSession, f"{path}/quarantine")
        self._triaged = _classify_records(records, spec, template)
        self._tables = {"dead_letter": self.quarantine, "notification": self.outbox}

    def writer(
        self, after_write: Callable[[Batch], None] | None = None
    ) -> DataStreamWriter:
        """Build the stream writer. A batch replayed after a crash is not written twice.

        `after_write` is called after a batch is written and before its offsets are committed, for
        example to trigger the sender.
        """

        def write_batch(classified: DataFrame, batch: Batch) -> None:
            with cached(classified):
                if self._texts:
                    bodies = classified.select("notification.body").dropna()
                    self._texts.deliver(bodies, f"{batch.stream}-{batch.number}")
                for column, table in self._tables.items():
                    batch.append_once(
                        table,
                        classified.filter(F.isnotnull(column)).select(f"{column}.*"),
                    )
            if after_write:
                after_write(batch)

        for column, table in self._tables.items():
            table.create(self._triaged.schema[column].dataType)
        return build_table_writer(
            self._triaged, list(self._tables.values()), write_batch
        )


def _classify_records(
    records: DataFrame, spec: TableSpec, template: Template
) -> DataFrame:
    """Parse each record once into a notification or a dead letter, dropping all other records."""
    notification = F.struct(
        *POSITION_COLUMNS,
        *key_columns(spec),
        notification_id(spec).alias("notification_id"),
        render_notification_body(spec, template).alias("body"),
    )
    decoded = decode(filter_by_topic(records, spec.topic), spec, AFTER_IMAGE_ONLY)
    return decoded.filter(is_rejected() | has_op(INSERT)).select(
        F.when(is_valid_change(), notification).alias("notification"),
        F.when(is_rejected(), F.struct(*RECORD_COLUMNS, rejection_reason())).alias(
            "dead_letter"
        ),
    )


def filter_from_committed_offsets(
    records: DataFrame, commits: DataFrame, group: str, topic: str
) -> DataFrame:
    """Return a topic's records from a consumer group's committed offsets, to resume its work.

    A partition without a commit is read from the beginning, and a committed offset need not exist
    in the log. The per-partition offsets become a filter whose lower bound is pushed down to the scan.
    """
    group_commits = filter_by_topic(commits, topic).filter(F.col("group_name") == group)
    start_offsets = dict(
        get_committed_offsets(group_commits)
        .select("log_partition", "next_offset")
        .collect()
    )
    records = filter_by_topic(records, topic)
    if not start_offsets:
        return records
    partition = F.col("log_partition")
    offset = F.col("log_offset")
    start_offset = F.map_from_arrays(
        F.lit(list(start_offsets)), F.lit(list(start_offsets.values()))
    )[partition]
    candidates = records.filter(
        ~partition.isin(list(start_offsets)) | (offset >= min(start_offsets.values()))
    )
    return candidates.filter(start_offset.isNull() | (offset >= start_offset))
