"""DuckDB reference queries for the `capturing` jobs."""

from rowtide.plans.shared_sql import (
    EVENTS,
    NUMBER_PATTERN,
    ORDER_FIELDS,
    utc_midnight,
    latest_events_subquery,
)

_NUMERIC_PRICE = f"regexp_full_match(price, '{NUMBER_PATTERN}')"


def _side(alias: str, prefix: str) -> str:
    return ", ".join(
        f"{alias}.{name} AS {prefix}{name}" for name in ORDER_FIELDS.split(", ")
    )


def _json_image(row: str) -> str:
    return f"""if({row} IS NULL, NULL, json_object(
        'id', order_id, 'order_date', epoch_us({row}.order_date),
        'customer_name', {row}.customer_name, 'product_name', {row}.product_name,
        'price', CAST({row}.price AS VARCHAR), 'quantity', {row}.quantity,
        'status', {row}.status))"""


APPLY_ORDER_DEFAULTS = """
    SELECT request_id, id,
           if(list_contains(omitted, 'order_date'), received_at, order_date) AS order_date,
           customer_name, product_name, price, quantity,
           if(list_contains(omitted, 'status'), 'PENDING', status) AS status
    FROM order_inserts
"""

_VALUE_RULES = {
    "null_id": "id IS NULL",
    "existing_id": "id IN (SELECT id FROM source_orders)",
    "long_customer_name": "length(customer_name) > 100",
    "long_product_name": "length(product_name) > 100",
    "long_status": "length(status) > 20",
    "bad_price": f"NOT {_NUMERIC_PRICE}",
    "price_overflow": f"{_NUMERIC_PRICE} AND "
    "coalesce(abs(try_cast(price AS DECIMAL(38, 2))) >= 100000000, true)",
    "quantity_overflow": "quantity NOT BETWEEN -2147483648 AND 2147483647",
}
_DUPLICATE_ID = "id IN (SELECT id FROM order_inserts GROUP BY id HAVING count(*) > 1)"

CHECK_ORDER_CONSTRAINTS = " UNION ALL ".join(
    f"SELECT request_id, '{rule}' AS rule, id FROM order_inserts WHERE {violation}"
    for rule, violation in {**_VALUE_RULES, "repeated_id": _DUPLICATE_ID}.items()
)

LOAD_NEW_ORDERS = f"""
    SELECT id, {ORDER_FIELDS}, CAST(NULL AS BIGINT) AS request_id FROM source_orders
    UNION ALL
    SELECT id, order_date, customer_name, product_name, try_cast(price AS DECIMAL(10, 2)),
           CAST(quantity AS INTEGER), status, request_id
    FROM ({APPLY_ORDER_DEFAULTS})
    WHERE {" AND ".join(f"({violation}) IS NOT TRUE" for violation in _VALUE_RULES.values())}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id) = 1
"""

SNAPSHOT_CUSTOMER_TABLE = """
    SELECT c_custkey, 'shop.public.customer' AS topic,
           CAST(json_object('payload', json_object('c_custkey', c_custkey)) AS VARCHAR) AS msg_key,
           CAST(json_object('payload', json_object(
               'before', NULL,
               'after', json_object(
                   'c_custkey', c_custkey, 'c_name', c_name, 'c_nationkey', c_nationkey,
                   'c_acctbal',
                   CAST(try_cast(CAST(c_acctbal AS VARCHAR) AS DECIMAL(18, 2)) AS VARCHAR),
                   'c_mktsegment', c_mktsegment),
               'source', json_object('schema', 'public', 'table', 'customer'),
               'op', 'r')) AS VARCHAR) AS msg_value
    FROM customer
"""

DIFF_ORDER_SNAPSHOTS = f"""
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN b.id IS NULL THEN 'c' WHEN a.id IS NULL THEN 'd' ELSE 'u' END AS op,
           {_side("b", "before_")}, {_side("a", "after_")}
    FROM source_orders_prev b FULL JOIN source_orders a ON a.id = b.id
    WHERE a IS DISTINCT FROM b
"""

ENCODE_CHANGE_RECORDS = f"""
    SELECT order_id, lsn, tombstone, 'shop.public.orders' AS topic,
           CAST(json_object('payload', json_object('id', order_id)) AS VARCHAR) AS msg_key,
           if(tombstone, NULL, CAST(json_object('payload', json_object(
               'before', {_json_image("before_row")},
               'after', {_json_image("after_row")},
               'source', json_object('schema', 'public', 'table', 'orders', 'lsn', lsn,
                                     'ts_ms', CAST(floor(epoch_us(commit_time) / 1000) AS BIGINT)),
               'op', op)) AS VARCHAR)) AS msg_value
    FROM (SELECT *, unnest(if(op = 'd', [false, true], [false])) AS tombstone FROM {EVENTS})
"""

CAPTURE_SOURCE_TABLE = f"""
    WITH later AS (
        SELECT * FROM {EVENTS} WHERE commit_time >= {utc_midnight("2024-03-11")}
    ), records AS (
        SELECT 0 AS part, id, 'r' AS op, (SELECT coalesce(min(lsn) - 1, 0) FROM later) AS lsn,
               {ORDER_FIELDS}
        FROM source_orders_prev
        UNION ALL BY NAME
        SELECT 1 AS part, lsn AS place, order_id AS id, op, lsn, after_row.* FROM later
        UNION ALL BY NAME
        SELECT 1 AS part, lsn AS place, order_id AS id FROM later WHERE op = 'd'
    )
    SELECT row_number() OVER (ORDER BY part, place, id, op NULLS LAST) - 1 AS log_offset,
           id, op, lsn, epoch_us(order_date) AS order_date, customer_name, product_name,
           CAST(price AS VARCHAR) AS price, quantity, status
    FROM records
"""


def _replica_subquery(condition: str) -> str:
    applied = latest_events_subquery(
        f"commit_time >= {utc_midnight('2024-03-11')} AND {condition}"
    )
    return f"""(
        SELECT order_id AS id, after_row.*, lsn FROM {applied} WHERE op <> 'd'
        UNION ALL
        SELECT *, NULL FROM source_orders_prev WHERE id NOT IN (SELECT order_id FROM {applied})
    )"""


def _serialized_image_columns(image: str) -> str:
    templates = {"order_date": "epoch_us({})", "price": "CAST({} AS VARCHAR)"}
    return ", ".join(
        f"{templates.get(name, '{}').format(f'{image}_row.{name}')} AS {image}_{name}"
        for name in ORDER_FIELDS.split(", ")
    )


BOOTSTRAP_REPLICA_FROM_CAPTURE = f"""
    SELECT 'at_dump' AS stage, id, {ORDER_FIELDS}, lsn,
           CASE WHEN held IS NULL THEN 'missing' WHEN dumped IS NULL THEN 'extra'
                WHEN held IS DISTINCT FROM dumped THEN 'different' ELSE 'same' END AS finding
    FROM (
        SELECT *, struct_pack({ORDER_FIELDS}) AS held
        FROM {_replica_subquery(f"commit_time < {utc_midnight('2024-03-18')}")}
    )
    FULL JOIN (SELECT id, struct_pack({ORDER_FIELDS}) AS dumped FROM source_orders) USING (id)
    UNION ALL
    SELECT 'final', *, NULL FROM {_replica_subquery("true")}
"""

PUBLISH_CHANGES_TO_TOPIC = f"""
    WITH events AS (
        SELECT *, order_id AS id, lsn AS place,
               if(commit_time < {utc_midnight("2024-02-01")}, 1,
                  if(commit_time < {utc_midnight("2024-03-01")}, 2, 3)) AS delivery
        FROM {EVENTS}
    ), records AS (
        SELECT * FROM events
        UNION ALL BY NAME
        SELECT delivery, place, id FROM events WHERE op = 'd'
    )
    SELECT 'shop.public.orders' AS topic, 0 AS log_partition,
           row_number() OVER (ORDER BY delivery, place, id, op NULLS LAST) - 1 AS log_offset,
           id, op, tx_id, lsn, CAST(floor(epoch_us(commit_time) / 1000) AS BIGINT) AS commit_ms,
           {_serialized_image_columns("before")}, {_serialized_image_columns("after")}
    FROM records
"""
