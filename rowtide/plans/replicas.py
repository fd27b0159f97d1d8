"""Current state, point-in-time snapshots and version histories rebuilt from CDC events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import parse_utc
from rowtide.operators import history, state
from rowtide.operators.merge import merge_changes
from rowtide.operators.reconcile import (
    compare_rows,
    repair_from_dump,
    find_replica_differences,
)
from rowtide.operators.renumbering import trace_key_changes
from rowtide.session import work_folder
from rowtide.shop import (
    CUSTOMERS,
    DUMP_TAKEN,
    MONTH_STARTS,
    ORDER_FIELDS,
    ORDER_KEY,
    ORDERS,
    PREVIOUS_DUMP_TAKEN,
)
from rowtide.sinks.folders import write_folder
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.tables import read_table

REWIND_TO = parse_utc("2024-03-04")
SAMPLE_FRACTION = 0.1


def _read_changes_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes").withColumnRenamed(
        "order_id", "id"
    )


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current orders table from the raw log, handling late and duplicate events."""
    return state.build_replica_from_log(
        read_table(spark, data_dir, "change_log"), ORDERS
    )


def replicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current customers table, built from its topic in the shared log."""
    replica = state.build_replica_from_log(
        read_table(spark, data_dir, "change_log"), CUSTOMERS
    )
    return write_folder(replica, work_folder(spark, "customers"))


def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the orders table as of the end of January and the end of February."""
    return state.get_states_as_of(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY, MONTH_STARTS
    )


def merge_changes_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all later changes into a stored copy of the previous dump. The merge is idempotent."""
    table = VersionedTable(spark, work_folder(spark, "orders"))
    dump = read_table(spark, data_dir, "source_orders_prev")
    table.overwrite(dump.withColumn("lsn", F.lit(None).cast("bigint")))
    changes = _read_changes_by_id(spark, data_dir).filter(
        F.col("commit_time") >= PREVIOUS_DUMP_TAKEN
    )
    merge_changes(table, changes, ORDERS.keys)
    merge_changes(table, changes, ORDERS.keys)
    return table.read()


def rewind_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the last two weeks of changes in the latest dump using their before images."""
    in_range = (F.col("commit_time") >= REWIND_TO) & (F.col("commit_time") < DUMP_TAKEN)
    changes = _read_changes_by_id(spark, data_dir).filter(in_range)
    return state.roll_back_changes(
        read_table(spark, data_dir, "source_orders"), changes, ORDERS.keys
    )


def reconcile_replica_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the latest dump and a replay of the changes before it."""
    changes = _read_changes_by_id(spark, data_dir).filter(
        F.col("commit_time") < DUMP_TAKEN
    )
    return find_replica_differences(
        changes, read_table(spark, data_dir, "source_orders"), ORDERS.keys
    )


def repair_replica_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a stored replica from the latest dump and return the action taken for each order.

    Orders that changed after the dump are left untouched. The repair is idempotent.
    """
    replica = VersionedTable(spark, work_folder(spark, "orders"))
    latest = state.latest_versions(
        _read_changes_by_id(spark, data_dir), ORDERS.keys, ["commit_time"]
    )
    pre_repair_version = replica.overwrite(latest)
    dump = read_table(spark, data_dir, "source_orders")
    repair_from_dump(replica, dump, ORDERS.keys, DUMP_TAKEN)
    repair_from_dump(replica, dump, ORDERS.keys, DUMP_TAKEN)
    before, after = (
        replica.read(version).filter(~F.col("deleted")).select(*ORDERS.names)
        for version in (pre_repair_version, replica.version())
    )
    comparison = compare_rows(
        after, before, ORDERS.keys, ("added", "removed", "corrected", "kept")
    )
    return comparison.select(
        *ORDERS.keys, F.col("finding").alias("action"), *ORDER_FIELDS
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval (SCD Type 2)."""
    return history.build_version_history(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY
    )


def audit_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose before image or operation indicates that an earlier change is missing."""
    return history.find_continuity_errors(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY
    )


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new values of each field changed by an update."""
    return history.extract_field_changes(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY
    )


def trace_renumbered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each primary key change back to the order's original ID."""
    return trace_key_changes(read_table(spark, data_dir, "order_changes"), "order_id")


def sample_order_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full change history for a deterministic 10% sample of orders."""
    changes = read_table(spark, data_dir, "order_changes")
    sample = history.sample_histories(changes, ORDER_KEY, SAMPLE_FRACTION)
    return sample.select(*ORDER_KEY, "lsn", "op", "commit_time", "after_row.*")
