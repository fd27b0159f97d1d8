"""DuckDB reference queries for the `lake_care` jobs."""

from rowtide.plans.shared_sql import (
    EVENTS,
    ORDER_FIELDS,
    amount,
    existing_orders_subquery,
    latest_events_subquery,
    cast_money,
    utc_period,
    whole,
)

SERVE_LAKE_ORDERS = f"""
    SELECT id, coalesce({utc_period("second", "order_date")}, TIMESTAMP '1970-01-01') AS order_date,
           coalesce(customer_name, '') AS customer_name, coalesce(product_name, '') AS product_name,
           coalesce(price, 0) AS price, coalesce(quantity, 0) AS quantity,
           coalesce(status, '') AS status
    FROM lake_orders
"""

PURGE_DELETED_ORDERS = f"""
    SELECT id, {ORDER_FIELDS}, batch_no FROM lake_orders
    WHERE id NOT IN (SELECT order_id FROM {latest_events_subquery()} WHERE op = 'd')
"""

AUDIT_LAKE_COMPLETENESS = f"""
    WITH expected AS (
        SELECT order_id AS id, after_row.* FROM {EVENTS} WHERE after_row IS NOT NULL
    ), held AS (
        SELECT id, order_date, customer_name, product_name,
               try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)), quantity, status
        FROM lake_orders
    ), labelled AS (
        SELECT id, 'expected' AS label FROM expected
        UNION ALL SELECT id, 'held' FROM held
        UNION ALL SELECT id, 'missing' FROM (FROM expected EXCEPT ALL FROM held)
        UNION ALL SELECT id, 'surplus' FROM (FROM held EXCEPT ALL FROM expected)
    )
    SELECT id, count(*) FILTER (label = 'expected') AS expected_rows,
           count(*) FILTER (label = 'held') AS lake_rows,
           count(*) FILTER (label = 'missing') AS missing_rows,
           count(*) FILTER (label = 'surplus') AS surplus_rows
    FROM labelled GROUP BY id HAVING missing_rows + surplus_rows > 0
"""

LAKE_OVERCOUNT_BY_PRODUCT = f"""
    WITH lake AS (
        SELECT product_name, count(*) AS n, sum({amount()}) AS amount FROM lake_orders GROUP BY ALL
    ), now AS (
        SELECT product_name, count(*) AS n, sum({amount()}) AS amount
        FROM {existing_orders_subquery()} GROUP BY ALL
    )
    SELECT coalesce(lake.product_name, now.product_name) AS product_name,
           {whole("lake.n")} AS lake_rows, {cast_money("lake.amount")} AS lake_amount,
           {whole("now.n")} AS current_orders, {cast_money("now.amount")} AS current_amount,
           lake_amount - current_amount AS overcount
    FROM lake FULL JOIN now ON lake.product_name IS NOT DISTINCT FROM now.product_name
"""

LAKE_CONTROL_TOTALS = f"""
    SELECT count(*) AS n_rows, count(DISTINCT (id, {ORDER_FIELDS})) AS n_distinct_rows,
           {whole("sum(quantity)")} AS units, {cast_money(f"sum({amount()})")} AS amount
    FROM lake_orders
"""

ROWS_PER_LAKE_WRITE = """
    SELECT batch_no, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
    FROM lake_orders GROUP BY batch_no
"""

SERVED_STATUS_OVERVIEW = f"""
    SELECT status, count(*) AS n_versions, count(DISTINCT id) AS n_orders,
           max(order_date) AS latest_order
    FROM ({SERVE_LAKE_ORDERS}) GROUP BY status
"""
