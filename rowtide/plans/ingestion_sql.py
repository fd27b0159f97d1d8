"""DuckDB reference queries for the `ingestion` jobs."""

from rowtide.plans.shared_sql import (
    ORDER_MESSAGES,
    amount,
    utc_midnight,
    cast_money,
    typed_after_image_columns,
    utc_day,
    utc_period,
    whole,
)

_LAKE_COLUMNS = f"after_id AS id, {typed_after_image_columns('DOUBLE')}"
_FROM_VERSIONS = f"FROM {ORDER_MESSAGES} WHERE after_id IS NOT NULL"

PARSE_CHANGE_EVENTS = f"""
    SELECT log_partition, log_offset, msg_value IS NULL AS tombstone, op, lsn, commit_ms,
           before_id, before_order_date, before_customer_name, before_product_name, before_price,
           before_quantity, before_status,
           after_id, after_order_date, after_customer_name, after_product_name, after_price,
           after_quantity, after_status
    FROM {ORDER_MESSAGES}
"""

STREAM_ORDERS_TO_LAKE = f"SELECT {_LAKE_COLUMNS} {_FROM_VERSIONS}"

PAID_SALES_END_TO_END = f"""
    SELECT product_name, count(*) AS n_rows, {whole("sum(quantity)")} AS units,
           {cast_money(f"sum({amount()})")} AS amount
    FROM ({STREAM_ORDERS_TO_LAKE}) WHERE status = 'PAID' GROUP BY product_name
"""

RESUME_LAKE_INGEST = f"""
    SELECT log_partition, log_offset, if(log_time < {utc_midnight("2024-02-15")}, 1, 2) AS run_no,
           {_LAKE_COLUMNS}
    {_FROM_VERSIONS}
"""

INGEST_ADDED_COLUMN = f"""
    SELECT log_partition, log_offset, {_LAKE_COLUMNS},
           if(log_time < {utc_midnight("2024-03-08")}, NULL, doc ->> '$.payload.after.channel')
               AS channel
    {_FROM_VERSIONS}
"""

COMPACT_LAKE_DURING_INGEST = (
    f"SELECT log_partition, log_offset, {_LAKE_COLUMNS} {_FROM_VERSIONS}"
)

BACKFILL_LAKE_WITH_LINEAGE = f"""
    SELECT log_partition, log_offset, {utc_day("log_time")} AS log_day, op, lsn,
           try(epoch_ms(commit_ms)) AS commit_time,
           after_id AS id, {typed_after_image_columns("DECIMAL(10, 2)")}
    {_FROM_VERSIONS}
"""

SERVE_COMMITTED_LAKE = f"""
    SELECT stage, coalesce(after_status, '') AS status, count(*) AS n_rows,
           count(DISTINCT after_id) AS n_orders, {whole("sum(after_quantity)")} AS units,
           {utc_period("second", "make_timestamp(max(coalesce(after_order_date, 0)))")}
               AS last_order
    FROM (
        SELECT *, unnest(['loaded', 'compacted', 'interrupted', 'resumed']) AS stage
        {_FROM_VERSIONS}
    )
    WHERE stage = 'resumed' OR log_time < {utc_midnight("2024-03-01")}
    GROUP BY 1, 2
"""
