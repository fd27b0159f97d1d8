"""Jobs that monitor the raw change log and clean it for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import dead_letters, log_audit, log_cleanup
from rowtide.session import work_folder
from rowtide.shop import ORDERS
from rowtide.sinks.folders import write_folder
from rowtide.sources.change_log import POSITION_COLUMNS
from rowtide.sources.tables import read_table

INCLUDED_TABLES = ("public.orders", "public.customers")


def change_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operation counts, reject counts, offset range and bytes for each topic partition."""
    return log_audit.compute_partition_metrics(
        read_table(spark, data_dir, "change_log"), ORDERS
    )


def find_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log, which ingestion silently skips."""
    return log_audit.offset_gaps(read_table(spark, data_dir, "change_log"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag and oldest unconsumed record time per topic partition."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return log_audit.compute_consumer_lag(
        commits, read_table(spark, data_dir, "change_log")
    )


def find_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order changes that arrived after a newer change and would corrupt a naive replica."""
    return log_audit.find_out_of_order_changes(
        read_table(spark, data_dir, "change_log"), ORDERS
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types seen in order messages, flagging fields not in the schema."""
    return log_audit.field_inventory(read_table(spark, data_dir, "change_log"), ORDERS)


def route_included_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the included source tables' records, partitioned by table, and return them."""
    log = read_table(spark, data_dir, "change_log")
    records = log_cleanup.filter_by_source_table(log, INCLUDED_TABLES)
    routed = write_folder(
        records, work_folder(spark, "routed"), partition_by="table_name"
    )
    return routed.select("topic", *POSITION_COLUMNS, "table_name", "op")


def split_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid order records separately; return rejects with payload and reason."""
    records = read_table(spark, data_dir, "change_log")
    split = dead_letters.quarantine(records, ORDERS, work_folder(spark, "dead-letters"))
    return split.quarantined.select(*POSITION_COLUMNS, "reason", "msg_value")


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed order envelopes, write a replay log and return the recovered records."""
    records = read_table(spark, data_dir, "change_log")
    split = dead_letters.replay(records, ORDERS, work_folder(spark, "replay"))
    return split.accepted.select(*POSITION_COLUMNS, "repair", *ORDERS.keys, "op", "lsn")


def dedupe_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated log with each order event's first delivery and its delivery count."""
    deduplicated = log_cleanup.deduplicate_events(
        read_table(spark, data_dir, "change_log"), ORDERS
    )
    cleaned = write_folder(deduplicated, work_folder(spark, "cleaned-log"))
    return cleaned.select(
        *ORDERS.keys, "lsn", *POSITION_COLUMNS, "log_time", "op", "deliveries"
    )


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a log of the latest record per non-tombstoned key, to speed up consumer bootstrap."""
    compacted = log_cleanup.compact_by_message_key(
        read_table(spark, data_dir, "change_log")
    )
    return write_folder(compacted, work_folder(spark, "compacted-log"))
