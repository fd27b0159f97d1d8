"""Streaming jobs that maintain tables incrementally.

Each job replays a stored table as three batches in arrival order, restarting the consumer from
its checkpoint for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowtide.operators.commission import build_rate_lookup
from rowtide.session import work_folder
from rowtide.shop import ORDER_KEY, ORDERS
from rowtide.sources.change_log import POSITION_COLUMNS
from rowtide.sources.file_stream import Replay
from rowtide.sources.tables import read_table
from rowtide.streaming.alerts import UnpaidOrderMonitor
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.dedupe import build_live_events
from rowtide.streaming.digests import build_live_digests
from rowtide.streaming.replica import build_live_history, build_live_replica
from rowtide.streaming.totals import (
    build_live_commission,
    build_live_log_health,
    build_live_net_sales,
)

DELIVERIES = 3


def _create_replay(spark: SparkSession, data_dir: str, name: str) -> Replay:
    return Replay.as_stored(read_table(spark, data_dir, name), DELIVERIES)


def _consume_replay(replay: Replay, writer: DataStreamWriter) -> None:
    consumer = Consumer(work_folder(replay.stream.sparkSession, "checkpoint"))
    for _ in replay.deliveries():
        consumer.drain(writer)


def stream_dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated order events to a table, regardless of how late they arrive."""
    replay = _create_replay(spark, data_dir, "order_changes")
    events = replay.stream.select(*ORDER_KEY, "lsn", "op", "commit_time", "after_row.*")
    table, writer = build_live_events(events, ORDER_KEY, work_folder(spark, "events"))
    _consume_replay(replay, writer)
    return table.read()


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each order from the raw log, using soft deletes."""
    replay = _create_replay(spark, data_dir, "change_log")
    table, writer = build_live_replica(
        replay.stream, ORDERS, work_folder(spark, "orders")
    )
    _consume_replay(replay, writer)
    return table.read().drop(*POSITION_COLUMNS)


def stream_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 order history, correcting validity intervals when events arrive late."""
    replay = _create_replay(spark, data_dir, "order_changes")
    table, writer = build_live_history(
        replay.stream, ORDER_KEY, work_folder(spark, "history")
    )
    _consume_replay(replay, writer)
    return table.read().filter(~F.col("deleted")).drop("deleted")


def stream_net_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the net change in units and order value over hourly commit-time windows."""
    replay = _create_replay(spark, data_dir, "order_changes")
    table, writer = build_live_net_sales(
        replay.stream, ORDER_KEY, work_folder(spark, "net-sales")
    )
    _consume_replay(replay, writer)
    return table.read()


def stream_commission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sales and commission totals per product, net of refunds, updates and deletes."""
    replay = _create_replay(spark, data_dir, "order_changes")
    rates = build_rate_lookup(read_table(spark, data_dir, "commission_rates"))
    table, writer = build_live_commission(
        replay.stream, rates, ORDER_KEY, work_folder(spark, "totals")
    )
    _consume_replay(replay, writer)
    return table.read()


def stream_unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each new order that was still pending 24 hours after it was placed."""
    replay = _create_replay(spark, data_dir, "order_changes")
    monitor = UnpaidOrderMonitor(replay.stream, ORDER_KEY, work_folder(spark, "unpaid"))
    _consume_replay(replay, monitor.writer)
    return monitor.alerts()


def stream_customer_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders with a 30-minute gap and maintain a digest per session."""
    replay = _create_replay(spark, data_dir, "order_changes")
    table, writer = build_live_digests(
        replay.stream, ORDER_KEY, work_folder(spark, "digests")
    )
    _consume_replay(replay, writer)
    return table.read()


def stream_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track record, tombstone and reject counts and maximum capture delay per topic and hour."""
    replay = _create_replay(spark, data_dir, "change_log")
    table, writer = build_live_log_health(
        replay.stream, ORDERS, work_folder(spark, "log-health")
    )
    _consume_replay(replay, writer)
    return table.read()
