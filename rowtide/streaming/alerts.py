"""Alerts for new orders that were not paid, cancelled or deleted before their deadline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import to_micros
from rowtide.operators.changes import DELETE, INSERT, deduplicate_events, has_op
from rowtide.operators.joins import lookup_join
from rowtide.operators.merge import AffectedFiles, filter_by_key_ranges
from rowtide.operators.ordered import min_before, apply_sliced_window
from rowtide.session import cached
from rowtide.shop import PENDING
from rowtide.sinks.versioned import VersionedTable
from rowtide.streaming.consumer import Batch, build_table_writer
from rowtide.streaming.memory import RangePartitionedTable

_LATEST_COMMIT_KEY = "latest_commit_micros"


class UnpaidOrderMonitor:
    """Tracks new pending orders and flags those that no later event settles within `timeout`.

    State is stored in two tables under `path`. `unsettled` holds the pending inserts; rows marked
    `overdue` are the alerts. `settlements` stores settlement events so they can be matched with
    out-of-order inserts. A late-arriving settlement retracts the alert if it met the deadline.
    Deadlines are checked against the latest commit time seen, not the wall clock, so a replay
    produces the same alerts.
    """

    def __init__(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        path: str,
        timeout: timedelta = timedelta(hours=24),
    ) -> None:
        spark = changes.sparkSession
        self._keys = keys
        self._patience = timeout
        self.unsettled = VersionedTable(
            spark, f"{path}/unsettled", cluster_by=["lsn", *keys]
        )
        self.settlements = RangePartitionedTable(spark, f"{path}/settlements", keys[0])
        is_settlement = has_op(DELETE) | ~F.col("after_row.status").eqNullSafe(PENDING)
        events = changes.select(
            *keys,
            "lsn",
            "op",
            "commit_time",
            is_settlement.alias("settles"),
            "after_row.customer_name",
            "after_row.product_name",
        )
        self.unsettled.create(self._opened(events).schema)
        self.writer = build_table_writer(
            events, [self.settlements, self.unsettled], self._apply
        )

    def alerts(self) -> DataFrame:
        """Return the orders that are past their deadline."""
        return self.unsettled.read().filter("overdue").drop("overdue")

    def _opened(self, events: DataFrame) -> DataFrame:
        deadline = F.timestamp_micros(
            F.unix_micros("commit_time") + to_micros(self._patience)
        )
        return events.filter(has_op(INSERT) & ~F.col("settles")).select(
            *self._keys,
            "lsn",
            deadline.alias("deadline"),
            "customer_name",
            "product_name",
            F.lit(False).alias("overdue"),
        )

    def _apply(self, events: DataFrame, batch: Batch) -> None:
        with cached(events):
            batch_micros = events.agg(F.unix_micros(F.max("commit_time"))).first()[0]
            if batch_micros is None:
                return
            latest_micros = max(
                batch_micros,
                self.unsettled.version().notes.get(_LATEST_COMMIT_KEY, batch_micros),
            )
            is_overdue = F.col("deadline") < F.timestamp_micros(F.lit(latest_micros))
            new_settlements = events.filter("settles").select(
                *self._keys, "lsn", "commit_time"
            )
            if not batch.is_in(self.settlements):
                self.settlements.add(new_settlements, batch.receipt)

            affected_files = AffectedFiles(
                self.unsettled, partial(self._affected, events, is_overdue)
            )
            new_inserts = self._opened(events)
            inserts = affected_files.rows.unionByName(new_inserts)
            # Stored inserts were already checked against past settlements, so look up only new ones.
            settlements = new_settlements.unionByName(
                self.settlements.around(new_inserts)
            )
            with cached(self._with_settlements(inserts, settlements)) as order_events:
                unsettled = self._not_settled_in_time(order_events).select(
                    *inserts.columns
                )
                metadata = {**batch.receipt, _LATEST_COMMIT_KEY: latest_micros}
                affected_files.replace_with(
                    unsettled.withColumn("overdue", is_overdue), metadata
                )

    def _affected(
        self, events: DataFrame, is_overdue: Column, stored: DataFrame
    ) -> DataFrame:
        """Return the stored inserts that the batch may settle, duplicate or make overdue."""
        earliest_commits = events.groupBy(*self._keys).agg(
            F.min("commit_time").alias("soonest")
        )
        within_deadline = F.col("soonest") <= F.col("deadline")
        candidates = filter_by_key_ranges(stored, events, self._keys[0])
        newly_overdue = stored.filter(is_overdue & ~F.col("overdue"))
        return lookup_join(
            candidates, earliest_commits, self._keys, "left_semi", within_deadline
        ).union(newly_overdue)

    def _with_settlements(
        self, inserts: DataFrame, settlements: DataFrame
    ) -> DataFrame:
        """Union the inserts with the settlements for the same orders, and deduplicate."""
        order_keys = inserts.select(*self._keys).distinct()
        matched = lookup_join(settlements, order_keys, self._keys, "left_semi")
        return deduplicate_events(
            inserts.unionByName(matched, allowMissingColumns=True), self._keys
        )

    def _not_settled_in_time(self, order_events: DataFrame) -> DataFrame:
        """Return the inserts that have no subsequent settlement by their deadline.

        Uses a running minimum of settlement time per order, in descending `lsn`, to avoid a join.
        """
        with_settled_at = apply_sliced_window(
            order_events.withColumn("backwards", F.bitwise_not("lsn")),
            self._keys,
            ["backwards"],
            settled_at=min_before(F.col("commit_time")),
        )
        settled_in_time = F.coalesce(
            F.col("settled_at") <= F.col("deadline"), F.lit(False)
        )
        return with_settled_at.filter(F.isnotnull("deadline") & ~settled_in_time)
