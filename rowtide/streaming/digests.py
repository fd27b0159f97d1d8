"""Sessionize each customer's orders into digests.

Spark's session windows require a watermark, which drops late orders, and they sort all of a
customer's orders in one task. This module uses the stored digests as state and pre-aggregates each
batch to one span per customer and time bucket. Even for a heavily skewed customer, the row count
is therefore bounded by the number of time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.amounts import total
from rowtide.functions.times import epoch_periods, to_micros
from rowtide.operators.changes import INSERT, has_op
from rowtide.operators.joins import lookup_join
from rowtide.operators.merge import AffectedFiles
from rowtide.session import cached
from rowtide.shop import order_amount
from rowtide.sinks.versioned import VersionedTable
from rowtide.streaming.consumer import Batch, LiveTable
from rowtide.streaming.dedupe import build_deduplicating_writer


def build_live_digests(
    changes: DataFrame,
    keys: Sequence[str],
    path: str,
    gap: timedelta = timedelta(minutes=30),
    horizon: str | None = None,
) -> LiveTable:
    """Build a live table with one row per customer session of new orders at most `gap` apart.

    A late-arriving order can extend a digest or merge two digests into one.
    """
    gap_micros = to_micros(gap)
    customer_inserts = changes.filter(
        has_op(INSERT) & F.isnotnull("after_row.customer_name")
    )
    amount = order_amount("after_row").alias("amount")
    orders = customer_inserts.select(
        *keys, "lsn", "commit_time", "after_row.customer_name", amount
    )
    table = VersionedTable(
        changes.sparkSession, path, cluster_by=["last_time", "customer_name"]
    )
    table.create(_bucket_orders_into_spans(orders, gap_micros).schema)

    def merge_batch(new_orders: DataFrame, batch: Batch) -> None:
        with cached(_bucket_orders_into_spans(new_orders, gap_micros)) as spans:
            earliest_micros = spans.agg(F.unix_micros(F.min("first_time"))).first()[0]
            if earliest_micros is None:
                return
            is_recent = F.col("last_time") >= F.timestamp_micros(
                F.lit(earliest_micros - gap_micros)
            )
            affected_files = AffectedFiles(
                table,
                lambda stored: _filter_digests_within_gap(
                    stored.filter(is_recent), spans, gap_micros
                ),
            )
            digests = _merge_spans_within_gap(
                affected_files.rows.unionByName(spans), gap_micros
            )
            affected_files.replace_with(digests, batch.receipt)

    return LiveTable(
        table, build_deduplicating_writer(orders, keys, table, merge_batch, horizon)
    )


def _aggregate_spans(spans: DataFrame, group_id: Column) -> DataFrame:
    grouped = spans.withColumn("label", group_id).groupBy("customer_name", "label")
    return grouped.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_orders").alias("n_orders"),
        total("amount").alias("amount"),
    ).drop("label")


def _bucket_orders_into_spans(orders: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate orders into one span per customer and time bucket.

    Buckets are one gap wide, so a span's orders share a session regardless of later arrivals.
    """
    order_time = F.col("commit_time")
    order_spans = orders.withColumns(
        {"first_time": order_time, "last_time": order_time, "n_orders": F.lit(1)}
    )
    return _aggregate_spans(order_spans, epoch_periods(order_time, gap_micros))


def _filter_digests_within_gap(
    digests: DataFrame, spans: DataFrame, gap_micros: int
) -> DataFrame:
    time_bounds = spans.groupBy("customer_name").agg(
        (F.unix_micros(F.min("first_time")) - gap_micros).alias("earliest"),
        (F.unix_micros(F.max("last_time")) + gap_micros).alias("latest"),
    )
    overlaps = F.expr(
        "unix_micros(last_time) >= earliest AND unix_micros(first_time) <= latest"
    )
    return lookup_join(digests, time_bounds, ["customer_name"], "left_semi", overlaps)


def _merge_spans_within_gap(spans: DataFrame, gap_micros: int) -> DataFrame:
    window = Window.partitionBy("customer_name").orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = (
        F.unix_micros("first_time") - F.unix_micros(previous_end) > gap_micros
    )
    return _aggregate_spans(
        spans.withColumn("opens", starts_session), F.count_if("opens").over(window)
    )
