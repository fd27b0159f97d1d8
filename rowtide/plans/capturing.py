"""Source-side jobs: load new orders and encode snapshots and changes as log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.capture import (
    diff_snapshots,
    encode_changes,
    build_initial_log,
    to_snapshot_reads,
)
from rowtide.operators.changes import deduplicate_events
from rowtide.operators.columns import flatten_with_prefix
from rowtide.operators.constraints import apply_defaults, load_requests, find_violations
from rowtide.operators.envelope import (
    AFTER_IMAGE_ONLY,
    BOTH_IMAGES,
    decode,
    decode_keyed_changes,
    message_keys,
)
from rowtide.operators.merge import merge_changes
from rowtide.operators.reconcile import compare_rows
from rowtide.session import materialize, work_folder
from rowtide.shop import (
    CUSTOMER_ACCOUNTS,
    DUMP_TAKEN,
    MONTH_STARTS,
    ORDER_FIELDS,
    ORDER_KEY,
    ORDERS,
    PREVIOUS_DUMP_TAKEN,
)
from rowtide.sinks.folders import write_folder
from rowtide.sinks.topics import BrokerTopic, StoredTopic
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.change_log import POSITION_COLUMNS
from rowtide.sources.file_stream import Replay
from rowtide.sources.tables import read_table
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.publisher import build_publisher_writer


def apply_order_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to the omitted columns of incoming orders, preserving explicit nulls."""
    requests = read_table(spark, data_dir, "order_inserts")
    return apply_defaults(requests, ORDERS).select("request_id", *ORDERS.names)


def check_order_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key, length and numeric constraint violation in the incoming orders."""
    requests = read_table(spark, data_dir, "order_inserts")
    return find_violations(
        requests, read_table(spark, data_dir, "source_orders"), ORDERS
    )


def load_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming orders into a copy of the orders table, quarantining the invalid ones."""
    work_dir = work_folder(spark, "load-orders")
    table = VersionedTable(spark, f"{work_dir}/orders")
    existing = read_table(spark, data_dir, "source_orders")
    table.overwrite(existing.withColumn("request_id", F.lit(None).cast("bigint")))
    requests = read_table(spark, data_dir, "order_inserts")
    load_requests(
        requests, ORDERS, table, rejects=VersionedTable(spark, f"{work_dir}/rejects")
    )
    return table.read()


def snapshot_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one snapshot message per customer account, as sent when CDC is enabled for a table."""
    snapshot_reads = to_snapshot_reads(
        read_table(spark, data_dir, "customer"), CUSTOMER_ACCOUNTS
    )
    messages = encode_changes(snapshot_reads, CUSTOMER_ACCOUNTS)
    return messages.select(*CUSTOMER_ACCOUNTS.keys, "topic", "msg_key", "msg_value")


def diff_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the two snapshots of the orders table."""
    old_snapshot = read_table(spark, data_dir, "source_orders_prev")
    new_snapshot = read_table(spark, data_dir, "source_orders")
    return diff_snapshots(old_snapshot, new_snapshot, ORDERS.keys).select(
        *ORDERS.keys,
        "op",
        *flatten_with_prefix("before_row", ORDER_FIELDS, "before_"),
        *flatten_with_prefix("after_row", ORDER_FIELDS, "after_"),
    )


def encode_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order event as a keyed JSON message, adding a tombstone after each delete."""
    events = deduplicate_events(read_table(spark, data_dir, "order_changes"), ORDER_KEY)
    messages = encode_changes(events.withColumn("id", F.col("order_id")), ORDERS)
    return messages.select(
        *ORDER_KEY, "lsn", "tombstone", "topic", "msg_key", "msg_value"
    )


def _build_captured_log(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = read_table(spark, data_dir, "source_orders_prev")
    changes = read_table(spark, data_dir, "order_changes").withColumnRenamed(
        "order_id", "id"
    )
    records = build_initial_log(snapshot, changes, ORDERS, taken_at=PREVIOUS_DUMP_TAKEN)
    return write_folder(records, work_folder(spark, "captured-log"))


def capture_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the earlier snapshot and all later changes as one ordered log, then decode it."""
    decoded = decode(_build_captured_log(spark, data_dir), ORDERS, AFTER_IMAGE_ONLY)
    after_cols = flatten_with_prefix("after", ORDER_FIELDS, "")
    return decoded.select("log_offset", *message_keys(ORDERS), "op", "lsn", *after_cols)


def bootstrap_replica_from_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a replica from the captured log's initial snapshot, then apply the rest of the log.

    Stage `at_dump` compares the replica with the later source snapshot, as of that snapshot's time.
    Stage `final` is the replica after the whole log. Unchanged snapshot rows have a null `lsn`.
    """
    captured = materialize(
        decode_keyed_changes(_build_captured_log(spark, data_dir), ORDERS), "changes"
    )
    replica = VersionedTable(spark, work_folder(spark, "orders"))
    null_lsn = F.lit(None).cast("bigint").alias("lsn")
    replica.overwrite(
        captured.filter("in_snapshot").select(*ORDERS.keys, "after_row.*", null_lsn)
    )
    changes = captured.filter(~F.col("in_snapshot"))

    merge_changes(
        replica, changes.filter(F.col("commit_time") < DUMP_TAKEN), ORDERS.keys
    )
    snapshot = read_table(spark, data_dir, "source_orders")
    labels = ("extra", "missing", "different", "same")
    comparison = compare_rows(replica.read(), snapshot, ORDERS.keys, labels)
    snapshot_stage = comparison.select(F.lit("at_dump").alias("stage"), "*")
    # Commit times are not monotonic, so earlier deletes must be replayed with the later changes.
    merge_changes(replica, changes, ORDERS.keys)
    final_stage = replica.read().withColumn("stage", F.lit("final"))
    return snapshot_stage.unionByName(final_stage, allowMissingColumns=True)


def publish_changes_to_topic(
    spark: SparkSession,
    data_dir: str,
    destination: StoredTopic | BrokerTopic | None = None,
) -> DataFrame:
    """Publish order changes in monthly batches, restarting between batches, then decode the topic.

    If `destination` is omitted, a stored log is used instead of a broker.
    """
    topic = destination or StoredTopic(spark, work_folder(spark, "topic"))
    changes = read_table(spark, data_dir, "order_changes").withColumnRenamed(
        "order_id", "id"
    )
    replay = Replay(changes.drop("prior_id"), F.col("commit_time"), MONTH_STARTS)
    writer = build_publisher_writer(replay.whole_deliveries(), ORDERS, topic)
    consumer = Consumer(work_folder(spark, "checkpoint"))
    for _ in replay.deliveries():
        consumer.drain(writer)
    return decode(topic.read(), ORDERS, BOTH_IMAGES, with_origin=True).select(
        "topic",
        *POSITION_COLUMNS,
        *message_keys(ORDERS),
        "op",
        "tx_id",
        "lsn",
        "commit_ms",
        *flatten_with_prefix("before", ORDER_FIELDS, "before_"),
        *flatten_with_prefix("after", ORDER_FIELDS, "after_"),
    )
