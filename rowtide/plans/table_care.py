"""Table maintenance: migrations, checksums and derived table refreshes."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import utc_day
from rowtide.operators import ledger
from rowtide.operators.checksums import compare_checksums, compute_partition_checksums
from rowtide.operators.columns import union_all
from rowtide.operators.derived import DerivedTableDefinition, refresh
from rowtide.operators.migrations import (
    AddColumn,
    ChangeType,
    FillNulls,
    RenameColumn,
    MigrationStep,
    ChecksumMismatchError,
    StepFailedError,
    migrate,
)
from rowtide.session import work_folder
from rowtide.sinks.folders import write_folder
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.tables import read_table

ORDER_MIGRATIONS = (
    MigrationStep(
        "10", "add amount", AddColumn("amount", "decimal(38,2)", "price * quantity")
    ),
    MigrationStep("1.10", "name unknown products", FillNulls("product", "'UNKNOWN'")),
    MigrationStep("2", "widen quantity", ChangeType("quantity", "bigint")),
    MigrationStep("1", "add currency", AddColumn("currency", "string", "'USD'")),
    MigrationStep(
        "1.2", "rename product_name", RenameColumn("product_name", "product")
    ),
)

_AMOUNT = "CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(38, 2)) AS amount"

DAILY_PRODUCT_SALES = DerivedTableDefinition(
    "orders, units and amount per day and product",
    "SELECT order_day, product_name, count(*) AS n_orders, coalesce(sum(quantity), 0) AS units, "
    f"{_AMOUNT} FROM {{source}} GROUP BY order_day, product_name",
)
DAILY_ORDERS = DerivedTableDefinition(
    "all orders per day",
    f"SELECT order_day, count(*) AS n_orders, {_AMOUNT} FROM {{source}} GROUP BY order_day",
)
DAILY_SOLD_ORDERS = DerivedTableDefinition(
    "sold orders per day",
    f"SELECT order_day, count(*) AS n_orders, {_AMOUNT} FROM {{source}} "
    "WHERE status IN ('PAID', 'SHIPPED') GROUP BY order_day",
)


def _create_orders_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = VersionedTable(spark, work_folder(spark, "orders"))
    table.overwrite(read_table(spark, data_dir, "source_orders"))
    return table


def _read_dump_with_order_day(
    spark: SparkSession, data_dir: str, dump: str
) -> DataFrame:
    return read_table(spark, data_dir, dump).withColumn(
        "order_day", utc_day("order_date")
    )


def _store_checksums(orders: DataFrame) -> DataFrame:
    path = work_folder(orders.sparkSession, "checksums")
    return write_folder(compute_partition_checksums(orders, "order_day"), path)


def migrate_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all migrations to a copy of the orders table. The second run is a no-op."""
    table = _create_orders_table(spark, data_dir)
    migrate(table, ORDER_MIGRATIONS)
    migrate(table, ORDER_MIGRATIONS)
    return table.read()


def _summarize_state_after(
    table: VersionedTable, entry: ledger.LedgerEntry
) -> DataFrame:
    snapshot = table.read(table.version(entry.table_version))
    return snapshot.agg(
        F.lit(entry.installed_rank).alias("installed_rank"),
        F.lit(entry.run_no).alias("run_no"),
        F.lit(entry.version).alias("version"),
        F.lit(entry.success).alias("success"),
        F.count("*").alias("n_rows"),
        sum(F.count_if(F.isnull(name)) for name in snapshot.columns).alias(
            "null_values"
        ),
    )


def recover_failed_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate migration failure and recovery, and summarize the table at each ledger entry.

    Run 1 fails on a missing column, which run 2 adds. Run 3 is rejected because it modifies an
    applied step. Run 4 restores that step and applies a lower-versioned step out of order.
    """
    fill_status = MigrationStep("1", "default status", FillNulls("status", "'PENDING'"))
    fill_name = MigrationStep(
        "1.1", "name unknown customers", FillNulls("customer_name", "'UNKNOWN'")
    )
    add_region = MigrationStep("1.5", "add region", AddColumn("region", "string"))
    fill_region = MigrationStep("2", "default region", FillNulls("region", "'NORTH'"))
    fill_quantity = MigrationStep("3", "default quantity", FillNulls("quantity", "0"))
    edited_fill_status = replace(fill_status, change=FillNulls("status", "'NEW'"))

    table = _create_orders_table(spark, data_dir)
    with suppress(StepFailedError):
        migrate(table, [fill_status, fill_region, fill_quantity], run_no=1)
    migrate(table, [fill_status, fill_region, fill_quantity, add_region], run_no=2)
    with suppress(ChecksumMismatchError):
        migrate(
            table,
            [edited_fill_status, fill_region, fill_quantity, add_region, fill_name],
            run_no=3,
        )
    migrate(
        table,
        [fill_status, fill_region, fill_quantity, add_region, fill_name],
        run_no=4,
    )
    return union_all(
        _summarize_state_after(table, entry)
        for entry in ledger.entries(table.version())
    )


def checksum_table_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the row count and checksum for each day of the orders table."""
    return _store_checksums(_read_dump_with_order_day(spark, data_dir, "source_orders"))


def compare_day_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order day as new, changed, unchanged or missing since the previous dump."""
    stored = _store_checksums(
        _read_dump_with_order_day(spark, data_dir, "source_orders_prev")
    )
    current = compute_partition_checksums(
        _read_dump_with_order_day(spark, data_dir, "source_orders"), "order_day"
    )
    return compare_checksums(stored, current, "order_day")


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily product sales from the previous dump, then refresh only changed partitions."""
    table = VersionedTable(
        spark, work_folder(spark, "daily-sales"), partition_by="order_day"
    )
    for run_no, dump in enumerate(["source_orders_prev", "source_orders"], start=1):
        refresh(
            table,
            _read_dump_with_order_day(spark, data_dir, dump),
            DAILY_PRODUCT_SALES,
            run_no,
        )
    return table.read()


def refresh_changed_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily totals four times, restricting the definition to sold orders from run 3.

    Returns a snapshot of the table after each run. Only runs 1 and 3 write data.
    """
    table = VersionedTable(
        spark, work_folder(spark, "daily-orders"), partition_by="order_day"
    )
    orders = _read_dump_with_order_day(spark, data_dir, "source_orders")
    definitions = [DAILY_ORDERS, DAILY_ORDERS, DAILY_SOLD_ORDERS, DAILY_SOLD_ORDERS]
    snapshots = []
    for run_no, definition in enumerate(definitions, start=1):
        refresh(table, orders, definition, run_no)
        snapshots.append(table.read().select(F.lit(run_no).alias("run_no"), "*"))
    return union_all(snapshots)
