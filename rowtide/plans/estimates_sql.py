"""DuckDB reference queries for the exact values that the `estimates` jobs approximate."""

from rowtide.plans.shared_sql import (
    EVENTS,
    MESSAGES,
    amount,
    existing_orders_subquery,
    utc_midnight,
    cast_money,
    commission_rate_subquery,
    utc_day,
)

DISTINCT_CUSTOMERS_AND_ORDERS = f"""
    SELECT CASE grouping(order_month, order_day)
               WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
           coalesce(order_day, order_month) AS period_start, count(*) AS n_rows,
           count(DISTINCT customer_name) AS customers, count(DISTINCT id) AS orders
    FROM (
        SELECT *, {utc_day("order_date")} AS order_day,
               CAST(date_trunc('month', order_day) AS DATE) AS order_month
        FROM lake_orders WHERE order_date IS NOT NULL
    )
    GROUP BY ROLLUP (order_month, order_day)
"""

CAPTURE_DELAYS = f"""
    SELECT topic, {utc_day("log_time")} AS log_day,
           list_sort(list(epoch_us(log_time) // 1000 - commit_ms)) AS delays
    FROM {MESSAGES} WHERE reason IS NULL GROUP BY topic, log_day
"""

LAKE_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, CAST({name} AS VARCHAR) AS value, count(*) AS n_rows
    FROM lake_orders GROUP BY {name}
    """ for name in ("id", "customer_name", "product_name"))

OUTCOMES_OF_SCORED_ORDERS = f"""
    SELECT order_id, arg_min(commit_time, lsn) FILTER (op = 'c' AND prior_id IS NULL) AS opened_at,
           coalesce(bool_or(after_row.status = 'CANCELLED'), false) AS cancelled
    FROM order_changes GROUP BY order_id HAVING opened_at >= {utc_midnight("2024-03-01")}
"""

NEW_ORDERS_PER_PRODUCT_AND_DAY = f"""
    SELECT after_row.product_name, {utc_day("commit_time")} AS order_day, count(*) AS n_orders
    FROM {EVENTS} WHERE op = 'c' AND prior_id IS NULL AND after_row.product_name IS NOT NULL
    GROUP BY ALL
"""

FULL_COMMISSION_ON_PENDING_ORDERS = f"""
    SELECT product_name, count(*) AS n_pending, {cast_money(f"sum({amount()})")} AS pending_amount,
           {cast_money(f"round(sum({amount()} * rate), 2)")} AS full_commission
    FROM (SELECT *, {commission_rate_subquery("o")} AS rate FROM {existing_orders_subquery()} o WHERE status = 'PENDING')
    GROUP BY product_name
"""
