"""Current-state and version history (SCD Type 2) tables maintained from a CDC stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.changes import DELETE, has_op, last_per_key
from rowtide.operators.envelope import AFTER_IMAGE_ONLY, decode_valid_changes
from rowtide.operators.joins import lookup_join
from rowtide.operators.ordered import SlicedWindow, next_row
from rowtide.operators.state import latest_versions
from rowtide.sources.change_log import POSITION_COLUMNS
from rowtide.spec import TableSpec
from rowtide.streaming.buffered import BufferedTable
from rowtide.streaming.consumer import LiveTable


class ReplicaTable(BufferedTable):
    """Stores the latest version of each key, by `lsn`.

    Deletes are soft: the row is kept and marked `deleted` so that a late update cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path, keys, cluster_by=keys)

    def concerned(self, stored: DataFrame, buffered: DataFrame, how: str) -> DataFrame:
        return lookup_join(stored, buffered.select(*self.keys), self.keys, how)

    def resolve(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, ["lsn", *POSITION_COLUMNS])


class HistoryTable(BufferedTable):
    """An SCD Type 2 table with one row per event, valid until the key's next event by `lsn`.

    Deletes are kept as rows marked `deleted`, so an out-of-order delete still closes the preceding
    version. Clustering by `next_lsn` separates closed versions from open ones and sorts them by
    when they closed, so a merge rewrites them only as far back as its oldest late-arriving event.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path, keys, cluster_by=["next_lsn", *keys])

    def concerned(self, stored: DataFrame, buffered: DataFrame, how: str) -> DataFrame:
        earliest_lsns = buffered.groupBy(*self.keys).agg(
            F.min("lsn").alias("earliest_new")
        )
        is_affected = F.isnull("next_lsn") | (
            F.col("next_lsn") >= F.col("earliest_new")
        )
        return lookup_join(stored, earliest_lsns, self.keys, how, is_affected)

    def resolve(self, rows: DataFrame) -> DataFrame:
        events = rows.drop("next_lsn", "valid_to").distinct()
        window = SlicedWindow.fit(rows, self.keys, ["lsn"])
        with_successor = window.scan(events, successor=next_row("lsn", "valid_from"))
        end_columns = {
            "next_lsn": F.col("successor.lsn"),
            "valid_to": F.col("successor.valid_from"),
        }
        return with_successor.withColumns(end_columns).select(*rows.columns)


def build_live_replica(
    records: DataFrame, spec: TableSpec, path: str
) -> LiveTable[ReplicaTable]:
    """Build a live `ReplicaTable` of a source table from its raw change log."""
    changes = decode_valid_changes(records, spec, AFTER_IMAGE_ONLY)
    changes = changes.select(*spec.keys, "lsn", "op", "after_row", *POSITION_COLUMNS)
    table = ReplicaTable(records.sparkSession, path, spec.keys)
    get_latest_versions = partial(
        latest_versions, keys=spec.keys, tiebreak=POSITION_COLUMNS
    )
    return LiveTable(table, table.writer(changes, get_latest_versions))


def build_live_history(
    changes: DataFrame, keys: Sequence[str], path: str
) -> LiveTable[HistoryTable]:
    """Build a live `HistoryTable` from typed changes. Duplicate events must be exact copies."""
    open_versions = changes.select(
        *keys,
        "lsn",
        F.lit(None).cast("bigint").alias("next_lsn"),
        F.col("commit_time").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        "after_row.*",
        has_op(DELETE).alias("deleted"),
    )
    table = HistoryTable(changes.sparkSession, path, keys)
    return LiveTable(
        table, table.writer(open_versions, lambda events: events.distinct())
    )
