"""Jobs that serve, audit, compact and purge the store's existing data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.amounts import total
from rowtide.operators.changes import prune_after_images
from rowtide.operators.columns import union_all
from rowtide.operators.compaction import compact, describe_file_layout
from rowtide.operators.joins import lookup_join
from rowtide.operators.merge import delete_keys
from rowtide.operators.ordered import apply_sliced_window, sum_before
from rowtide.operators.reconcile import find_lake_discrepancies
from rowtide.operators.sales import compute_lake_overcount
from rowtide.operators.state import get_current_state, get_deleted_keys
from rowtide.session import materialize, work_folder
from rowtide.shop import ORDER_KEY, ORDERS, order_amount, order_units
from rowtide.sinks.lake import Lake
from rowtide.sinks.serving import ServingTable
from rowtide.sinks.versioned import count_files
from rowtide.sources.file_stream import Replay
from rowtide.sources.tables import read_table
from rowtide.streaming.fan_out import FanOut

STATUS_OVERVIEW = """
    SELECT status,
           count(*) AS n_versions,
           count(DISTINCT id) AS n_orders,
           max(order_date) AS latest_order
    FROM IDENTIFIER(:orders)
    GROUP BY status
"""


def _create_lake(rows: DataFrame) -> Lake:
    lake = Lake(rows.sparkSession, work_folder(rows.sparkSession, "lake"))
    lake.land(rows)
    return lake


def _repartition_by_original_write(rows: DataFrame) -> DataFrame:
    """Put each `batch_no` in its own partition to reproduce the exported lake's file layout."""
    batches = materialize(rows.select("batch_no").distinct(), "lake-writes")
    partition_ids = apply_sliced_window(
        batches, [], ["batch_no"], task=sum_before(F.lit(1))
    )
    joined = lookup_join(rows, partition_ids, ["batch_no"], "inner")
    return joined.repartitionById(
        max(batches.count(), 1), F.col("task").cast("int")
    ).drop("task")


def serve_lake_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table over the even-numbered batches, append the odd ones and return all rows."""
    rows = read_table(spark, data_dir, "lake_orders")
    is_even_batch = F.col("batch_no") % 2 == 0
    lake = _create_lake(rows.filter(is_even_batch).drop("batch_no"))
    orders = ServingTable.in_new_database(lake, "orders")
    orders.register()
    lake.land(rows.filter(~is_even_batch).drop("batch_no"))
    return orders.sql(f"SELECT * FROM {orders.sql_name}")


def adhoc_sql_over_lake(
    spark: SparkSession, data_dir: str, query: str = STATUS_OVERVIEW
) -> DataFrame:
    """Stream three batches into the lake, running `query` on the serving table after each.

    Reference the table as `IDENTIFIER(:orders)`. `after_delivery` holds each result's batch number.
    """
    replay = Replay.as_stored(read_table(spark, data_dir, "lake_orders"), parts=3)
    lake = Lake(spark, work_folder(spark, "lake"))
    writer = lake.stream_writer(replay.stream.drop("batch_no"))
    orders = ServingTable.in_new_database(lake, "orders")
    results = []
    with FanOut({"lake": writer}, work_folder(spark, "checkpoints")) as ingest:
        for delivery_no in replay.deliveries():
            ingest.catch_up()
            result = orders.sql(query, {"orders": orders.sql_name})
            results.append(
                result.select(F.lit(delivery_no).alias("after_delivery"), "*")
            )
    return union_all(results)


def lake_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake file's row count, ID range, size and whether compaction would rewrite it."""
    lake = _create_lake(
        _repartition_by_original_write(read_table(spark, data_dir, "lake_orders"))
    )
    layout = describe_file_layout(
        lake, batch_no=F.min("batch_no"), min_id=F.min("id"), max_id=F.max("id")
    )
    return layout.filter(F.col("n_rows") > 0).select(
        "batch_no", "n_rows", "min_id", "max_id", "file_name", "file_bytes", "compact"
    )


def _compute_control_totals(lake: Lake, stage: str) -> DataFrame:
    rows = lake.read()
    row_count = F.col("count")
    return (
        rows.groupBy(*rows.columns)
        .count()
        .agg(
            F.lit(stage).alias("stage"),
            F.lit(count_files(rows)).cast("bigint").alias("n_files"),
            F.zeroifnull(F.sum(row_count)).alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            F.zeroifnull(F.sum(order_units() * row_count)).alias("units"),
            total(order_amount() * row_count.cast("decimal(16,0)")).alias("amount"),
        )
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake twice and return file counts and control totals before and after each run."""
    rows = _repartition_by_original_write(read_table(spark, data_dir, "lake_orders"))
    lake = _create_lake(rows.drop("batch_no"))
    totals = [_compute_control_totals(lake, "before")]
    for stage in ("after", "rerun"):
        compact(lake)
        totals.append(_compute_control_totals(lake, stage))
    return union_all(totals)


def purge_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge all lake rows for orders that were deleted at the source."""
    lake = _create_lake(read_table(spark, data_dir, "lake_orders"))
    deleted_keys = get_deleted_keys(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY
    )
    delete_keys(lake, deleted_keys.toDF(*ORDERS.keys), ORDERS.keys)
    return lake.read()


def audit_lake_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with missing, duplicate or mismatched row versions in the lake."""
    changes = read_table(spark, data_dir, "order_changes").withColumnRenamed(
        "order_id", "id"
    )
    return find_lake_discrepancies(
        changes, read_table(spark, data_dir, "lake_orders"), ORDERS.keys
    )


def lake_overcount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much summing all lake row versions overstates current order value per product."""
    changes = read_table(spark, data_dir, "order_changes")
    orders = get_current_state(
        prune_after_images(changes, "product_name", "price", "quantity"), ORDER_KEY
    )
    return compute_lake_overcount(read_table(spark, data_dir, "lake_orders"), orders)
