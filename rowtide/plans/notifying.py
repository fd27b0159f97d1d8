"""Notification jobs for new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import Template, replace_newlines
from rowtide.functions.times import parse_utc, utc_day
from rowtide.operators.notifications import (
    find_delivery_discrepancies,
    render_inserts,
    classify_message_files,
)
from rowtide.session import work_folder
from rowtide.shop import MONTH_STARTS, NEW_ORDER_MESSAGE, ORDER_KEY, ORDERS
from rowtide.sinks.folders import rebalance_for_write, write_folder, write_lines
from rowtide.sinks.lake import Lake
from rowtide.sinks.texts import TextOutbox
from rowtide.sources.change_log import POSITION_COLUMNS, filter_by_topic
from rowtide.sources.file_stream import Replay
from rowtide.sources.tables import read_table, stream_table
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.drills import crash, run_until_injected_failure
from rowtide.streaming.fan_out import FanOut
from rowtide.streaming.ingest import build_lake_writer
from rowtide.streaming.notifier import Notifier, filter_from_committed_offsets

NOTIFIER_GROUP = "notifier"
NOTIFIER_PAUSED = parse_utc("2024-02-15")

# Templates for the new-order line sent to the warehouse and for the legacy notifier's message.
ORDER_LINE = Template(
    "Order {order_id}: {quantity} x {product_name} for {customer_name} at {price}",
    null_text="?",
)
OLD_MESSAGE = Template(
    "Customer {customer_name} ordered {product_name} for {price} at {order_date}",
    null_text="None",
)


def notify_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a notification for every new order into an outbox, quarantining invalid messages."""
    records = stream_table(spark, data_dir, "change_log")
    notifier = Notifier(
        records, ORDERS, NEW_ORDER_MESSAGE, work_folder(spark, "notifier")
    )
    Consumer(work_folder(spark, "checkpoint")).drain(notifier.writer())
    return notifier.outbox.read()


def resume_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the notifier group's committed offsets and recover from an injected failure.

    The first run fails after writing a batch but before checkpointing it. The restart reprocesses
    that batch and must not produce duplicate notifications.
    """
    log = stream_table(spark, data_dir, "change_log")
    commits = read_table(spark, data_dir, "consumer_commits")
    unconsumed = filter_from_committed_offsets(
        log, commits, NOTIFIER_GROUP, ORDERS.topic
    )
    notifier = Notifier(
        unconsumed, ORDERS, NEW_ORDER_MESSAGE, work_folder(spark, "notifier")
    )
    consumer = Consumer(work_folder(spark, "checkpoint"))
    run_until_injected_failure(consumer, notifier.writer(after_write=crash))
    consumer.drain(notifier.writer())
    return notifier.outbox.read().select(*POSITION_COLUMNS, "id", "body")


def stream_notification_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new-order notifications to text files and count them by message body.

    The log is replayed by month. The first batch fails after its files are written but before it
    is checkpointed; the restart must not write them again.
    """
    records = filter_by_topic(read_table(spark, data_dir, "change_log"), ORDERS.topic)
    replay = Replay(records, F.col("log_time"), MONTH_STARTS)
    text_outbox = TextOutbox(spark, work_folder(spark, "texts"))
    notifier = Notifier(
        replay.stream,
        ORDERS,
        NEW_ORDER_MESSAGE,
        work_folder(spark, "outbox"),
        text_outbox,
    )
    consumer = Consumer(work_folder(spark, "checkpoint"))
    replay.deliver()
    run_until_injected_failure(consumer, notifier.writer(after_write=crash))
    for _ in replay.deliveries():
        consumer.drain(notifier.writer())
    return text_outbox.read().groupBy("body").agg(F.count("*").alias("n_written"))


def fan_out_lake_and_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one log to the lake and the outbox, and count each sink's rows per order.

    The notifier is stopped while the second half of the log arrives; lake ingestion keeps running.
    """
    records = filter_by_topic(read_table(spark, data_dir, "change_log"), ORDERS.topic)
    replay = Replay(records, F.col("log_time"), [NOTIFIER_PAUSED])
    lake = Lake(spark, work_folder(spark, "lake"))
    notifier = Notifier(
        replay.stream, ORDERS, NEW_ORDER_MESSAGE, work_folder(spark, "notifier")
    )
    writers = {
        "lake": build_lake_writer(replay.stream, ORDERS, lake),
        "notifier": notifier.writer(),
    }
    replay.deliver()
    with FanOut(writers, work_folder(spark, "checkpoints")) as consumers:
        consumers.catch_up()
        consumers.stop("notifier")
        replay.deliver()
        consumers.start("notifier")
        consumers.catch_up()

    lake_ids = lake.read().select("id", F.lit(True).alias("in_lake"))
    all_ids = lake_ids.union(notifier.outbox.read().select("id", F.lit(False)))
    return all_ids.groupBy("id").agg(
        F.count_if("in_lake").alias("lake_rows"),
        F.count_if(~F.col("in_lake")).alias("notifications"),
    )


def export_notification_texts(
    spark: SparkSession, data_dir: str, template: Template = ORDER_LINE
) -> DataFrame:
    """Write one text line per new order, partitioned by commit day, and return the lines."""
    inserts = render_inserts(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY, template
    )
    lines = inserts.select(
        utc_day("commit_time").alias("commit_day"),
        replace_newlines(F.col("body")).alias("line"),
    )
    return write_lines(
        lines, work_folder(spark, "order-lines"), partition_by="commit_day"
    )


def import_notification_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy single-message files into a day-partitioned outbox; quarantine invalid ones."""
    work_dir = work_folder(spark, "import-notifications")
    valid, invalid = classify_message_files(
        read_table(spark, data_dir, "notification_files")
    )
    write_folder(invalid, f"{work_dir}/set-aside")
    return write_folder(
        rebalance_for_write(valid, "written_day"), f"{work_dir}/outbox", "written_day"
    )


def audit_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile legacy messages with CDC inserts to find missing, duplicate or corrupt ones."""
    expected = render_inserts(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY, OLD_MESSAGE
    )
    return find_delivery_discrepancies(
        expected, read_table(spark, data_dir, "notification_files")
    )
