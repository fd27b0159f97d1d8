"""DuckDB reference queries for the `notifying` jobs."""

from rowtide.plans.shared_sql import (
    EVENTS,
    ORDER_MESSAGES,
    VALID_ORDER_MESSAGES,
    utc_day,
)

_TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S'"

_BODY = f"""
    'Khách hàng ' || coalesce(after_customer_name, 'None')
    || ' đã mua sản phẩm ' || coalesce(after_product_name, 'None')
    || ' với giá ' || coalesce(after_price, 'None')
    || ' vào lúc ' || coalesce(strftime(make_timestamp(after_order_date), {_TIMESTAMP_FORMAT}), 'None')
"""

NOTIFY_NEW_ORDERS = f"""
    SELECT log_partition, log_offset, id,
           concat_ws('-', clock[1:8], clock[9:12], '7' || digest[1:3],
                     '8' || digest[4:6], digest[7:18]) AS notification_id,
           {_BODY} AS body
    FROM (
        SELECT *, printf('%012x', commit_ms & 281474976710655) AS clock,
               md5(printf('["%d","%s","%d","%d"]', commit_ms, topic, lsn, id)) AS digest
        FROM {VALID_ORDER_MESSAGES} WHERE op = 'c'
    )
"""

RESUME_NOTIFICATIONS = f"""
    WITH starts AS (
        SELECT log_partition, next_offset FROM consumer_commits
        WHERE group_name = 'notifier' AND topic = 'shop.public.orders'
        QUALIFY row_number() OVER (
            PARTITION BY log_partition ORDER BY committed_at DESC, next_offset DESC) = 1
    )
    SELECT log_partition, log_offset, id, {_BODY} AS body
    FROM {VALID_ORDER_MESSAGES} LEFT JOIN starts USING (log_partition)
    WHERE op = 'c' AND (next_offset IS NULL OR log_offset >= next_offset)
"""

STREAM_NOTIFICATION_TEXTS = f"""
    SELECT {_BODY} AS body, count(*) AS n_written
    FROM {VALID_ORDER_MESSAGES} WHERE op = 'c' GROUP BY body
"""

FAN_OUT_LAKE_AND_OUTBOX = f"""
    SELECT after_id AS id, count(*) AS lake_rows,
           count(*) FILTER (reason IS NULL AND op = 'c') AS notifications
    FROM {ORDER_MESSAGES} WHERE after_id IS NOT NULL GROUP BY after_id
"""

EXPORT_NOTIFICATION_TEXTS = rf"""
    SELECT {utc_day("commit_time")} AS commit_day,
           regexp_replace(
               'Order ' || order_id || ': ' || coalesce(CAST(after_row.quantity AS VARCHAR), '?')
               || ' x ' || coalesce(after_row.product_name, '?')
               || ' for ' || coalesce(after_row.customer_name, '?')
               || ' at ' || coalesce(CAST(after_row.price AS VARCHAR), '?'),
               '[\r\n]', ' ', 'g') AS line
    FROM {EVENTS} WHERE op = 'c'
"""

IMPORT_NOTIFICATION_FILES = r"""
    SELECT notification_id, written_at, CAST(written_at AS DATE) AS written_day, body
    FROM (
        SELECT file_name[1:36] AS notification_id, body,
               epoch_ms(try_cast('0x' || file_name[1:8] || file_name[10:13] AS BIGINT))
                   AS written_at
        FROM notification_files
        WHERE body <> '' AND regexp_full_match(file_name,
            '[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\.txt')
    )
    WHERE year(written_at) <= 9999
"""

AUDIT_NOTIFICATIONS = f"""
    WITH expected AS (
        SELECT 'Customer ' || coalesce(after_row.customer_name, 'None')
               || ' ordered ' || coalesce(after_row.product_name, 'None')
               || ' for ' || coalesce(CAST(after_row.price AS VARCHAR), 'None')
               || ' at ' || coalesce(
                   strftime(make_timestamp(epoch_us(after_row.order_date)), {_TIMESTAMP_FORMAT}), 'None')
               AS body, count(*) AS n
        FROM {EVENTS} WHERE op = 'c' GROUP BY body
    ), written AS (
        SELECT body, count(*) AS n FROM notification_files GROUP BY body
    )
    SELECT body, coalesce(expected.n, 0) AS n_expected, coalesce(written.n, 0) AS n_written,
           CASE WHEN n_expected = 0 THEN 'unexpected' WHEN n_written < n_expected THEN 'lost'
                ELSE 'repeated' END AS finding
    FROM expected FULL JOIN written USING (body) WHERE n_expected <> n_written
"""
