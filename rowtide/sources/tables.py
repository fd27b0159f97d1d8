"""The shop's exported tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import apply_default_settings
from rowtide.sources.change_log import RECORD_SCHEMA
from rowtide.sources.file_stream import stream_parquet

_ORDER_FIELDS = (
    "order_date timestamp, customer_name string, product_name string, price decimal(10,2), "
    "quantity int, status string"
)

SCHEMAS = {
    "change_log": RECORD_SCHEMA,
    "consumer_commits": (
        "group_name string, topic string, log_partition int, next_offset bigint, "
        "committed_at timestamp"
    ),
    "order_changes": (
        "order_id bigint, lsn bigint, op string, tx_id bigint, commit_time timestamp, "
        f"prior_id bigint, before_row struct<{_ORDER_FIELDS}>, after_row struct<{_ORDER_FIELDS}>"
    ),
    "source_orders": f"id bigint, {_ORDER_FIELDS}",
    "source_orders_prev": f"id bigint, {_ORDER_FIELDS}",
    "lake_orders": (
        "id bigint, order_date timestamp, customer_name string, product_name string, "
        "price double, quantity int, status string, batch_no bigint"
    ),
    "notification_files": "file_name string, body string",
    "order_inserts": (
        "request_id bigint, received_at timestamp, id bigint, order_date timestamp, "
        "customer_name string, product_name string, price string, quantity bigint, status string, "
        "omitted array<string>"
    ),
    "commission_rates": (
        "rate_id bigint, product_name string, valid_from timestamp, rate decimal(5,4)"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the library's session defaults and read a table with its declared schema."""
    apply_default_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but return a stream that starts from the table's first file."""
    apply_default_settings(spark)
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
