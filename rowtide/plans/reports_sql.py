"""DuckDB SQL equivalents of the plans in `reports`."""

from rowtide.plans.shared_sql import (
    EVENTS,
    amount,
    existing_orders_subquery,
    utc_midnight,
    cast_money,
    commission_rate_subquery,
    utc_day,
    utc_period,
    whole,
)

_SOLD = "status IN ('PAID', 'SHIPPED')"
_MONTH = f"CAST({utc_period('month', 'order_date')} AS DATE) AS order_month"
_AMOUNT = cast_money(f"sum({amount()})")
_PERIOD_CLOSE = utc_midnight("2024-03-01")

COMMISSION_REPORT = f"""
    SELECT {_MONTH}, product_name, count(*) AS n_orders,
           count(*) FILTER (rate IS NULL) AS n_unrated, {_AMOUNT} AS amount,
           {cast_money(f"round(sum({amount()} * rate), 2)")} AS commission
    FROM (SELECT *, {commission_rate_subquery("o")} AS rate FROM {existing_orders_subquery()} o WHERE {_SOLD})
    GROUP BY order_month, product_name
"""


def _commission_subquery(condition: str) -> str:
    return f"""(
        SELECT order_id, {amount()} * {commission_rate_subquery("o")} AS earned
        FROM {existing_orders_subquery(condition)} o WHERE {_SOLD} AND order_date < {_PERIOD_CLOSE}
    )"""


COMMISSION_ADJUSTMENTS = f"""
    SELECT order_id, {cast_money("booked.earned", 6)} AS closed_commission,
           {cast_money("actual.earned", 6)} AS final_commission,
           final_commission - closed_commission AS adjustment
    FROM {_commission_subquery(f"commit_time < {_PERIOD_CLOSE}")} booked
    FULL JOIN {_commission_subquery("true")} actual USING (order_id)
    WHERE adjustment <> 0
"""

SALES_ROLLUP = f"""
    SELECT CASE grouping(order_month, status, product_name)
               WHEN 0 THEN 'product' WHEN 1 THEN 'status' WHEN 3 THEN 'month' ELSE 'total'
           END AS grain,
           order_month, status, product_name, count(*) AS n_orders,
           {whole("sum(quantity)")} AS units, {_AMOUNT} AS amount
    FROM (SELECT *, {_MONTH} FROM {existing_orders_subquery()})
    GROUP BY ROLLUP (order_month, status, product_name)
"""

TOP_PRODUCTS_PER_DAY = f"""
    SELECT order_day,
           CAST(row_number() OVER (PARTITION BY order_day ORDER BY amount DESC, product_name)
                AS INTEGER) AS sales_rank,
           product_name, n_orders, amount
    FROM (
        SELECT {utc_day("order_date")} AS order_day, product_name, count(*) AS n_orders,
               {_AMOUNT} AS amount
        FROM {existing_orders_subquery()}
        WHERE {_SOLD} AND order_date IS NOT NULL AND product_name IS NOT NULL
        GROUP BY order_day, product_name
    )
    QUALIFY sales_rank <= 10
"""

CUSTOMER_ORDER_SUMMARY = f"""
    SELECT customer_name, count(*) AS n_orders, count(DISTINCT product_name) AS n_products,
           count(*) FILTER ({_SOLD}) AS n_sold,
           {cast_money(f"sum({amount()}) FILTER ({_SOLD})")} AS sold_amount,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM {existing_orders_subquery()} WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

TRANSACTION_SUMMARY = f"""
    SELECT tx_id, max(commit_time) AS commit_time, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
           count(*) AS n_events, count(DISTINCT order_id) AS n_orders,
           count(*) FILTER (op = 'c') AS n_inserts, count(*) FILTER (op = 'u') AS n_updates,
           count(*) FILTER (op = 'd') AS n_deletes,
           {cast_money(f"sum({amount('after_row.')} - {amount('before_row.')})")} AS net_amount
    FROM {EVENTS} WHERE tx_id IS NOT NULL GROUP BY tx_id
"""

STATUS_TRANSITIONS = f"""
    WITH turns AS (
        SELECT order_id, lsn, epoch_us(commit_time) AS micros, op = 'd' AS gone,
               if(op = 'd', NULL, after_row.status) AS status
        FROM {EVENTS}
        WINDOW story AS (PARTITION BY order_id ORDER BY lsn)
        QUALIFY op = 'd' OR coalesce(lag(op) OVER story, 'd') = 'd'
             OR lag(after_row.status) OVER story IS DISTINCT FROM after_row.status
    ), stays AS (
        SELECT status AS from_status, lead(gone) OVER onward AS deleted,
               lead(status) OVER onward AS to_status, lead(micros) OVER onward - micros AS length_us
        FROM turns
        WINDOW onward AS (PARTITION BY order_id ORDER BY lsn)
        QUALIFY NOT gone AND deleted IS NOT NULL
    )
    SELECT from_status, deleted, to_status, n_stays, lengths[(n_stays + 1) // 2] AS median_us,
           lengths[(95 * n_stays + 99) // 100] AS p95_us, lengths[-1] AS max_us
    FROM (
        SELECT from_status, deleted, to_status, count(*) AS n_stays,
               list(length_us ORDER BY length_us) AS lengths
        FROM stays GROUP BY ALL
    )
"""

DAILY_STATUS_BACKLOG = f"""
    WITH dated AS (
        SELECT *, {utc_day("commit_time")} AS commit_day FROM order_changes
    ), calendar AS (
        SELECT CAST(unnest(generate_series(min(commit_day), max(commit_day), INTERVAL 1 DAY))
                    AS DATE) AS report_day
        FROM dated
    ), states AS (
        SELECT report_day, after_row.* FROM calendar JOIN dated ON commit_day <= report_day
        QUALIFY row_number() OVER (PARTITION BY report_day, order_id ORDER BY lsn DESC) = 1
            AND op <> 'd'
    )
    SELECT report_day, status, count(*) AS n_orders, {_AMOUNT} AS amount
    FROM states GROUP BY report_day, status
"""
