"""Jobs that ingest the raw order change log into the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowtide.functions.times import parse_utc, utc_day
from rowtide.operators.columns import flatten_with_prefix, union_all
from rowtide.operators.envelope import (
    AFTER_IMAGE_ONLY,
    BOTH_IMAGES,
    extract_after_images,
    commit_time,
    decode,
    extract_row_versions,
)
from rowtide.session import materialize, work_folder
from rowtide.shop import MONTH_STARTS, ORDERS
from rowtide.sinks.lake import LAKE_FORMATS, Lake
from rowtide.sinks.serving import ServingTable
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.change_log import POSITION_COLUMNS, filter_by_topic
from rowtide.sources.file_stream import Replay
from rowtide.sources.tables import read_table, stream_table
from rowtide.spec import Field
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.drills import crash, run_until_injected_failure
from rowtide.streaming.ingest import build_lake_writer
from rowtide.streaming.progress import read_progress, recording_progress

INGEST_PAUSED = parse_utc("2024-02-15")
CHANNEL_ADOPTED = parse_utc("2024-03-08")
MONTH_MIDDLES = (
    parse_utc("2024-01-16"),
    parse_utc("2024-02-15"),
    parse_utc("2024-03-16"),
)

_STATUS_TOTALS = """
    SELECT :stage AS stage, status, count(*) AS n_rows, count(DISTINCT id) AS n_orders,
           sum(quantity) AS units, max(order_date) AS last_order
    FROM IDENTIFIER(:orders)
    GROUP BY status
"""

_PAID_SALES = """
    SELECT product_name,
           count(*) AS n_rows,
           coalesce(sum(quantity), 0) AS units,
           CAST(coalesce(sum(try_cast(price AS DECIMAL(10, 2)) * quantity), 0) AS DECIMAL(38, 2))
               AS amount
    FROM IDENTIFIER(:orders)
    WHERE status = 'PAID'
    GROUP BY product_name
"""


def _read_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_topic(read_table(spark, data_dir, "change_log"), ORDERS.topic)


def parse_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order record's operation, log position and raw before and after images.

    Intended for inspecting the log: no records are dropped, and unparseable values are null.
    """
    return decode(_read_order_log(spark, data_dir), ORDERS, BOTH_IMAGES).select(
        *POSITION_COLUMNS,
        F.isnull("msg_value").alias("tombstone"),
        "op",
        "lsn",
        "commit_ms",
        *flatten_with_prefix("before", ORDERS.names, "before_"),
        *flatten_with_prefix("after", ORDERS.names, "after_"),
    )


def _build_ingested_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, work_folder(spark, "lake"))
    writer = build_lake_writer(
        stream_table(spark, data_dir, "change_log"), ORDERS, lake
    )
    Consumer(work_folder(spark, "checkpoint")).drain(writer)
    return lake


def stream_orders_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into an append-only lake of typed row versions and return its rows."""
    return _build_ingested_lake(spark, data_dir).read()


def paid_sales_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a lake, register it as a SQL table and query paid sales per product.

    Includes every row version with status PAID, even if the order was later deleted.
    """
    lake = _build_ingested_lake(spark, data_dir)
    orders = ServingTable.in_new_database(lake, "orders", serving_types=False)
    return orders.sql(_PAID_SALES, {"orders": orders.sql_name})


def resume_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log in two runs sharing a checkpoint, then run once more with no new data.

    Each row carries its log position and run number, to verify that a restart neither drops
    nor duplicates records.
    """
    replay = Replay(
        _read_order_log(spark, data_dir), F.col("log_time"), [INGEST_PAUSED]
    )
    lake = Lake(spark, work_folder(spark, "lake"))
    consumer = Consumer(work_folder(spark, "checkpoint"))
    for run_no in (1, 2, 3):
        if run_no <= replay.parts:
            replay.deliver()
        lineage = [*POSITION_COLUMNS, F.lit(run_no).alias("run_no")]
        consumer.drain(build_lake_writer(replay.stream, ORDERS, lake, lineage))
    return lake.read()


def ingest_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart ingestion with `channel` added to the source schema and return all lake rows.

    Existing files are not rewritten, so the new column is null for their rows.
    """
    replay = Replay(
        _read_order_log(spark, data_dir), F.col("log_time"), [CHANNEL_ADOPTED]
    )
    lake = Lake(spark, work_folder(spark, "lake"))
    consumer = Consumer(work_folder(spark, "checkpoint"))
    for spec in (ORDERS, ORDERS.with_field(Field("channel", StringType()))):
        replay.deliver()
        consumer.drain(build_lake_writer(replay.stream, spec, lake, POSITION_COLUMNS))
    return lake.read()


def compact_lake_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, compacting the lake between months, and return the serving table.

    Each month is written in two batches. The table is registered before ingestion starts.
    """
    batch_boundaries = sorted([*MONTH_STARTS, *MONTH_MIDDLES])
    replay = Replay(
        _read_order_log(spark, data_dir), F.col("log_time"), batch_boundaries
    )
    lake = Lake(spark, work_folder(spark, "lake"))
    writer = build_lake_writer(replay.stream, ORDERS, lake, POSITION_COLUMNS)
    orders = ServingTable.in_new_database(lake, "orders", serving_types=False)
    orders.register()
    consumer = Consumer(work_folder(spark, "checkpoint"))
    for delivery_no in replay.deliveries():
        consumer.drain(writer)
        if delivery_no % 2 == 0 and delivery_no < replay.parts:
            lake.compact()
    return spark.table(orders.sql_name)


def serve_committed_lake(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Register the lake once and run the same SQL query at four stages of ingestion.

    The stages are `loaded` (up to March), `compacted`, `interrupted` (a batch's files are written
    but not committed) and `resumed`. Only the last stage changes the result.
    """
    replay = Replay(_read_order_log(spark, data_dir), F.col("log_time"), MONTH_STARTS)
    lake = LAKE_FORMATS[table_format](spark, location or work_folder(spark, "lake"))
    writer = build_lake_writer(replay.stream, ORDERS, lake)
    consumer = Consumer(work_folder(spark, "checkpoint"))
    orders = ServingTable.in_new_database(lake, "orders")

    def query_status_totals(stage: str) -> DataFrame:
        totals = spark.sql(_STATUS_TOTALS, {"stage": stage, "orders": orders.sql_name})
        return materialize(totals, stage)

    def write_without_commit(batch_df: DataFrame, _batch_id: int) -> None:
        lake.write_files(batch_df)
        crash()

    for _ in MONTH_STARTS:
        replay.deliver()
        consumer.drain(writer)
    orders.register()
    results = [query_status_totals("loaded")]
    lake.compact()
    results.append(query_status_totals("compacted"))
    replay.deliver()
    failing_writer = extract_row_versions(
        replay.stream, ORDERS
    ).writeStream.foreachBatch(write_without_commit)
    run_until_injected_failure(consumer, failing_writer)
    results.append(query_status_totals("interrupted"))
    consumer.drain(writer)
    return union_all([*results, query_status_totals("resumed")])


def stream_ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log by month and return each batch's duration and rows read, written and dropped."""
    replay = Replay(_read_order_log(spark, data_dir), F.col("log_time"), MONTH_STARTS)
    writer = build_lake_writer(
        replay.stream, ORDERS, Lake(spark, work_folder(spark, "lake"))
    )
    progress_dir = work_folder(spark, "progress")
    consumer = Consumer(work_folder(spark, "checkpoint"))
    with recording_progress(spark, progress_dir):
        for _ in replay.deliveries():
            consumer.drain(writer)
    return read_progress(spark, progress_dir).drop("stream_id")


def backfill_lake_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily lake partitions from the full log, with exact prices and lineage columns.

    The backfill runs twice to simulate a retry: a rerun overwrites the same partitions.
    """
    lineage = [
        *POSITION_COLUMNS,
        utc_day("log_time").alias("log_day"),
        "op",
        "lsn",
        commit_time(),
    ]
    messages = decode(_read_order_log(spark, data_dir), ORDERS, AFTER_IMAGE_ONLY)
    after_images = extract_after_images(messages, ORDERS, lineage, exact=True)
    table = VersionedTable(
        spark, work_folder(spark, "backfill"), partition_by="log_day"
    )
    table.overwrite_partitions(after_images)
    return table.read(table.overwrite_partitions(after_images))
