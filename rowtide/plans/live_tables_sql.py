"""DuckDB reference queries that compute the final `live_tables` results in a single batch."""

from rowtide.plans.shared_sql import (
    EVENTS,
    LATEST_MESSAGE_PER_ID,
    MESSAGES,
    VALID_ORDER_MESSAGES,
    amount,
    cast_money,
    commission_rate_subquery,
    typed_after_image_columns,
    utc_period,
    whole,
)

STREAM_DEDUPE_CHANGES = (
    f"SELECT order_id, lsn, op, commit_time, after_row.* FROM {EVENTS}"
)

STREAM_UPSERT_ORDERS = f"""
    WITH latest AS (SELECT * FROM {VALID_ORDER_MESSAGES} QUALIFY {LATEST_MESSAGE_PER_ID})
    SELECT id, {typed_after_image_columns("DECIMAL(10, 2)")}, lsn, false AS deleted
    FROM latest WHERE op <> 'd'
    UNION ALL BY NAME
    SELECT id, lsn, true AS deleted FROM latest WHERE op = 'd'
"""

STREAM_ORDER_HISTORY = f"""
    SELECT order_id, lsn, lead(lsn) OVER story AS next_lsn, commit_time AS valid_from,
           lead(commit_time) OVER story AS valid_to, after_row.*
    FROM {EVENTS}
    WINDOW story AS (PARTITION BY order_id ORDER BY lsn)
    QUALIFY op <> 'd'
"""

STREAM_NET_SALES_WINDOWS = f"""
    SELECT {utc_period("hour", "commit_time")} AS window_start, count(*) AS n_events,
           {whole("sum(after_row.quantity)")} - {whole("sum(before_row.quantity)")} AS net_units,
           {cast_money(f"sum({amount('after_row.')} - {amount('before_row.')})")} AS net_amount
    FROM {EVENTS} GROUP BY window_start
"""

STREAM_COMMISSION_TOTALS = f"""
    WITH images AS (
        SELECT 1 AS sign, after_row.* FROM {EVENTS} UNION ALL SELECT -1, before_row.* FROM {EVENTS}
    )
    SELECT product_name, {whole("sum(sign)")} AS net_orders, {cast_money("sum(signed)")} AS net_amount,
           {cast_money("sum(signed * rate)", 6)} AS net_commission
    FROM (
        SELECT *, if(sign > 0, {amount()}, -{amount()}) AS signed, {commission_rate_subquery("images")} AS rate
        FROM images WHERE status IN ('PAID', 'SHIPPED')
    )
    GROUP BY product_name
"""

STREAM_UNPAID_ORDER_ALERTS = f"""
    SELECT * FROM (
        SELECT order_id, lsn, commit_time + INTERVAL 24 HOURS AS deadline,
               after_row.customer_name, after_row.product_name
        FROM {EVENTS} WHERE op = 'c' AND after_row.status = 'PENDING'
    ) waiting
    WHERE deadline < (SELECT max(commit_time) FROM order_changes) AND NOT EXISTS (
        SELECT 1 FROM order_changes later
        WHERE later.order_id = waiting.order_id AND later.lsn > waiting.lsn
          AND later.commit_time <= deadline
          AND (later.op = 'd' OR later.after_row.status IS DISTINCT FROM 'PENDING')
    )
"""

STREAM_CUSTOMER_DIGESTS = f"""
    WITH placed AS (
        SELECT after_row.customer_name, commit_time, {amount("after_row.")} AS amount,
               epoch_us(commit_time) - epoch_us(lag(commit_time) OVER (
                   PARTITION BY after_row.customer_name ORDER BY commit_time)) AS pause_us
        FROM {EVENTS} WHERE op = 'c' AND after_row.customer_name IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (pause_us > 1800000000)
                      OVER (PARTITION BY customer_name ORDER BY commit_time) AS digest_no
        FROM placed
    )
    SELECT customer_name, min(commit_time) AS first_time, max(commit_time) AS last_time,
           count(*) AS n_orders, {cast_money("sum(amount)")} AS amount
    FROM numbered GROUP BY customer_name, digest_no
"""

STREAM_LOG_HEALTH = f"""
    SELECT topic, {utc_period("hour", "log_time")} AS window_start, count(*) AS n_records,
           count(*) FILTER (msg_value IS NULL) AS n_tombstones,
           count(*) FILTER (reason <> 'tombstone') AS n_rejected,
           max(epoch_us(log_time) // 1000 - commit_ms) FILTER (reason IS NULL) AS max_delay_ms
    FROM {MESSAGES} GROUP BY topic, window_start
"""
