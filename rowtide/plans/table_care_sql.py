"""DuckDB SQL equivalents of the plans in `table_care`."""

from rowtide.plans.shared_sql import amount, cast_money, utc_day, whole

_DAY = f"{utc_day('order_date')} AS order_day"
_AMOUNT = cast_money(f"sum({amount()})")

_ROW_TEXT = " || ".join(
    f"coalesce(length(CAST({value} AS VARCHAR)) || ':' || {value}, 'N')"
    for value in (
        "id",
        "epoch_us(order_date)",
        "customer_name",
        "product_name",
        "price",
        "quantity",
        "status",
    )
)

MIGRATE_ORDERS_TABLE = """
    SELECT id, order_date, customer_name, coalesce(product_name, 'UNKNOWN') AS product, price,
           CAST(quantity AS BIGINT) AS quantity, status, 'USD' AS currency,
           CAST(CAST(price AS DECIMAL(24, 2)) * quantity AS DECIMAL(38, 2)) AS amount
    FROM source_orders
"""

RECOVER_FAILED_MIGRATION = """
    WITH nulls AS (
        SELECT count(*) AS n, n - count(customer_name) AS names, n - count(quantity) AS quantities,
               3 * n - count(order_date) - count(product_name) - count(price) AS lasting
        FROM source_orders
    )
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS installed_rank, unnest([1, 1, 2, 2, 2, 4]) AS run_no,
           unnest(['1', '2', '1.5', '2', '3', '1.1']) AS version,
           unnest([true, false, true, true, true, true]) AS success, n AS n_rows,
           lasting + unnest([names + quantities, names + quantities, names + quantities + n,
                             names + quantities, names, 0]) AS null_values
    FROM nulls
"""

CHECKSUM_TABLE_DAYS = f"""
    SELECT {_DAY}, count(*) AS n_rows,
           CAST(sum(CAST('0x' || md5({_ROW_TEXT})[1:15] AS BIGINT)) AS DECIMAL(38, 0)) AS checksum
    FROM source_orders GROUP BY order_day
"""

COMPARE_DAY_CHECKSUMS = f"""
    WITH placed AS (
        SELECT *, true AS is_old FROM source_orders_prev
        UNION ALL SELECT *, false FROM source_orders
    ), versions AS (
        SELECT * EXCLUDE (is_old), bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new
        FROM placed GROUP BY ALL
    )
    SELECT {_DAY},
           CASE WHEN NOT bool_or(in_old) THEN 'new' WHEN NOT bool_or(in_new) THEN 'missing'
                WHEN bool_and(in_old AND in_new) THEN 'unchanged' ELSE 'changed' END AS state,
           count(*) FILTER (in_old) AS old_rows, count(*) FILTER (in_new) AS new_rows
    FROM versions GROUP BY order_day
"""

REFRESH_CHANGED_DAYS = f"""
    WITH sales AS (
        SELECT {_DAY}, product_name, count(*) AS n_orders, {whole("sum(quantity)")} AS units,
               {_AMOUNT} AS amount
        FROM source_orders GROUP BY order_day, product_name
    )
    SELECT sales.*, if(state = 'unchanged', 1, 2) AS built_in_run
    FROM sales JOIN ({COMPARE_DAY_CHECKSUMS}) d ON d.order_day IS NOT DISTINCT FROM sales.order_day
"""

REFRESH_CHANGED_DEFINITION = f"""
    SELECT run_no, {_DAY}, count(*) AS n_orders, {_AMOUNT} AS amount,
           if(run_no <= 2, 1, 3) AS built_in_run
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS run_no FROM source_orders)
    WHERE run_no <= 2 OR status IN ('PAID', 'SHIPPED')
    GROUP BY run_no, order_day
"""
