"""Running totals stored in tables. Without a `horizon`, every late event updates its window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.amounts import total
from rowtide.operators.commission import MOVEMENT_SCHEMA, compute_commission_movements
from rowtide.operators.envelope import (
    capture_delay_ms,
    decode,
    is_rejected,
    is_valid_change,
    is_tombstone,
)
from rowtide.operators.joins import AsOfLookup
from rowtide.operators.merge import add_to_totals, upsert
from rowtide.operators.sales import net_amount
from rowtide.shop import is_sold, order_units
from rowtide.sinks.versioned import VersionedTable
from rowtide.spec import TableSpec
from rowtide.streaming.consumer import Batch, LiveTable, build_table_writer
from rowtide.streaming.dedupe import build_deduplicating_writer


def _key_by_window_start(windows: DataFrame) -> DataFrame:
    with_start = windows.withColumn("window", F.col("window.start"))
    return with_start.withColumnRenamed("window", "window_start")


def build_live_net_sales(
    changes: DataFrame,
    keys: Sequence[str],
    path: str,
    window_duration: str = "1 hour",
    horizon: str | None = None,
) -> LiveTable:
    """Build a live table of the net change in units and order value per commit-time window."""
    deltas = changes.select(
        *keys,
        "lsn",
        "commit_time",
        (order_units("after_row") - order_units("before_row")).alias("units"),
        net_amount().alias("amount"),
    )

    def aggregate_by_window(events: DataFrame) -> DataFrame:
        window_totals = events.groupBy(F.window("commit_time", window_duration)).agg(
            F.count("*").alias("n_events"),
            F.sum("units").alias("net_units"),
            total("amount").alias("net_amount"),
        )
        return _key_by_window_start(window_totals)

    def update_totals(events: DataFrame, batch: Batch) -> None:
        add_to_totals(
            table, aggregate_by_window(events), ["window_start"], batch.receipt
        )

    table = VersionedTable(changes.sparkSession, path, cluster_by=["window_start"])
    table.create(aggregate_by_window(deltas).schema)
    return LiveTable(
        table, build_deduplicating_writer(deltas, keys, table, update_totals, horizon)
    )


def build_live_commission(
    changes: DataFrame,
    rates: AsOfLookup,
    keys: Sequence[str],
    path: str,
    horizon: str | None = None,
) -> LiveTable:
    """Build a live table of net sales and commission per product.

    Only events that involve a sale are tracked in the deduplication state.
    """
    sale_changes = changes.filter(is_sold("before_row") | is_sold("after_row"))
    row_images = sale_changes.select(
        *keys, "lsn", "commit_time", "before_row", "after_row"
    )
    table = VersionedTable(changes.sparkSession, path, cluster_by=["product_name"])
    table.create(MOVEMENT_SCHEMA)

    def update_totals(events: DataFrame, batch: Batch) -> None:
        add_to_totals(
            table,
            compute_commission_movements(events, rates),
            ["product_name"],
            batch.receipt,
        )

    return LiveTable(
        table,
        build_deduplicating_writer(row_images, keys, table, update_totals, horizon),
    )


def build_live_log_health(
    records: DataFrame, spec: TableSpec, path: str, window_duration: str = "1 hour"
) -> LiveTable:
    """Build a live table of throughput, rejected record counts and maximum capture delay.

    The streaming state has one row per topic and log-time window. Each batch upserts the windows
    it changed. `n_records` increases monotonically, so it serves as the upsert's version column.
    """
    window_metrics = _key_by_window_start(
        decode(records, spec)
        .groupBy("topic", F.window("log_time", window_duration))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_tombstone()).alias("n_tombstones"),
            F.count_if(is_rejected()).alias("n_rejected"),
            F.max(F.when(is_valid_change(), capture_delay_ms())).alias("max_delay_ms"),
        )
    )
    keys = ["window_start", "topic"]
    table = VersionedTable(records.sparkSession, path, cluster_by=keys)
    table.create(window_metrics.schema)

    def upsert_batch(updated_windows: DataFrame, batch: Batch) -> None:
        upsert(table, updated_windows, keys, ["n_records"], notes=batch.receipt)

    return LiveTable(
        table,
        build_table_writer(window_metrics, [table], upsert_batch).outputMode("update"),
    )
