"""DuckDB SQL equivalents of the plans in `replicas`."""

from rowtide.plans.shared_sql import (
    EVENTS,
    LATEST_MESSAGE_PER_ID,
    ORDER_FIELDS,
    VALID_ORDER_MESSAGES,
    build_decode_query,
    existing_orders_subquery,
    utc_midnight,
    latest_events_subquery,
    parse_amount,
    typed_after_image_columns,
)

_FIELDS = ORDER_FIELDS.split(", ")

CURRENT_ORDERS = f"""
    SELECT id, {typed_after_image_columns("DECIMAL(10, 2)")}, lsn
    FROM {VALID_ORDER_MESSAGES} QUALIFY {LATEST_MESSAGE_PER_ID} AND op <> 'd'
"""

REPLICATE_CUSTOMERS = f"""
    SELECT id, doc ->> '$.payload.after.name' AS name, doc ->> '$.payload.after.tier' AS tier,
           doc ->> '$.payload.after.city' AS city,
           {parse_amount("doc ->> '$.payload.after.credit_limit'", "DECIMAL(10, 2)")}
               AS credit_limit,
           lsn
    FROM ({build_decode_query("change_log", {"id": "BIGINT"})})
    WHERE topic = 'shop.public.customers' AND reason IS NULL
    QUALIFY {LATEST_MESSAGE_PER_ID} AND op <> 'd'
"""

ORDERS_AS_OF = " UNION ALL ".join(
    f"SELECT {cutoff} AS as_of, * FROM {existing_orders_subquery(f'commit_time < {cutoff}')}"
    for cutoff in (utc_midnight("2024-02-01"), utc_midnight("2024-03-01"))
)

MERGE_CHANGES_INTO_SNAPSHOT = f"""
    WITH applied AS {latest_events_subquery(f"commit_time >= {utc_midnight('2024-03-11')}")}
    SELECT order_id AS id, after_row.*, lsn FROM applied WHERE op <> 'd'
    UNION ALL
    SELECT id, {ORDER_FIELDS}, NULL FROM source_orders_prev
    WHERE id NOT IN (SELECT order_id FROM applied)
"""

REPAIR_REPLICA_FROM_DUMP = f"""
    WITH newer AS (
        SELECT * FROM {latest_events_subquery()} WHERE commit_time >= {utc_midnight("2024-03-18")}
    ), repaired AS (
        SELECT order_id AS id, after_row.* FROM newer WHERE op <> 'd'
        UNION ALL
        SELECT * FROM source_orders WHERE id NOT IN (SELECT order_id FROM newer)
    )
    SELECT id,
           CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
                WHEN was IS DISTINCT FROM now THEN 'corrected' ELSE 'kept' END AS action,
           {ORDER_FIELDS}
    FROM (SELECT *, struct_pack({ORDER_FIELDS}) AS now FROM repaired)
    FULL JOIN (
        SELECT order_id AS id, struct_pack({ORDER_FIELDS}) AS was FROM {existing_orders_subquery()}
    ) USING (id)
"""

REWIND_SOURCE_TABLE = f"""
    WITH undone AS (
        SELECT * FROM order_changes
        WHERE commit_time >= {utc_midnight("2024-03-04")} AND commit_time < {utc_midnight("2024-03-18")}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn) = 1
    )
    SELECT order_id AS id, before_row.*, true AS rewound FROM undone WHERE op IN ('u', 'd')
    UNION ALL
    SELECT id, {ORDER_FIELDS}, false FROM source_orders
    WHERE id NOT IN (SELECT order_id FROM undone)
"""

_DIFFERING_FIELDS = ", ".join(
    f"if(after_row.{name} IS DISTINCT FROM dump.{name}, '{name}', NULL)"
    for name in _FIELDS
)

RECONCILE_REPLICA_WITH_SOURCE = f"""
    SELECT id, finding, if(finding = 'different', differing, NULL) AS differing_fields, last_lsn
    FROM (
        SELECT coalesce(dump.id, order_id) AS id, lsn AS last_lsn,
               coalesce(op <> 'd', false) AS rebuilt, concat_ws(',', {_DIFFERING_FIELDS}) AS differing,
               CASE WHEN dump.id IS NULL THEN if(rebuilt, 'extra', NULL)
                    WHEN NOT rebuilt THEN 'missing'
                    WHEN differing <> '' THEN 'different' END AS finding
        FROM {latest_events_subquery(f"commit_time < {utc_midnight('2024-03-18')}")}
        FULL JOIN source_orders dump ON dump.id = order_id
    )
    WHERE finding IS NOT NULL
"""

ORDER_HISTORY = f"""
    SELECT order_id, lsn, count(*) FILTER (op <> 'd') OVER story AS version_no,
           commit_time AS valid_from, lead(commit_time) OVER story AS valid_to,
           lead(op) OVER story IS NULL AS is_current,
           coalesce(lead(op) OVER story = 'd', false) AS ended_by_delete, after_row.*
    FROM {EVENTS}
    WINDOW story AS (PARTITION BY order_id ORDER BY lsn)
    QUALIFY op <> 'd'
"""

_MISMATCH = " OR ".join(
    f"before_row.{name} IS DISTINCT FROM last_row.{name}" for name in _FIELDS
)

AUDIT_CHANGE_CHAINS = f"""
    SELECT order_id, lsn, op,
           CASE WHEN op IN ('u', 'd') AND NOT alive THEN 'no_live_row'
                WHEN op = 'c' AND alive THEN 'insert_over_live_row'
                WHEN op IN ('u', 'd') AND ({_MISMATCH}) THEN 'before_mismatch' END AS fault,
           previous_lsn
    FROM (
        SELECT *, lag(lsn) OVER story AS previous_lsn, lag(after_row) OVER story AS last_row,
               coalesce(lag(op) OVER story <> 'd', false) AS alive
        FROM {EVENTS} WINDOW story AS (PARTITION BY order_id ORDER BY lsn)
    )
    WHERE fault IS NOT NULL
"""


def _as_text(image: str, name: str) -> str:
    value = f"epoch_us({image}.{name})" if name == "order_date" else f"{image}.{name}"
    return f"CAST({value} AS VARCHAR)"


COLUMN_CHANGE_AUDIT = " UNION ALL ".join(f"""
    SELECT order_id, lsn, '{name}' AS field_name, commit_time,
           {_as_text("before_row", name)} AS old_value, {_as_text("after_row", name)} AS new_value
    FROM {EVENTS} WHERE op = 'u' AND before_row.{name} IS DISTINCT FROM after_row.{name}
    """ for name in _FIELDS)

TRACE_RENUMBERED_ORDERS = """
    WITH RECURSIVE moves AS (
        SELECT DISTINCT order_id, lsn, prior_id FROM order_changes
        WHERE op = 'c' AND prior_id IS NOT NULL
    ), linked AS (
        SELECT *, (SELECT max(p.lsn) FROM moves p WHERE p.order_id = m.prior_id AND p.lsn < m.lsn)
                  AS link_lsn
        FROM moves m
    ), traced AS (
        SELECT order_id, lsn, prior_id, prior_id AS original_id, 1 AS hops
        FROM linked WHERE link_lsn IS NULL
        UNION ALL
        SELECT l.order_id, l.lsn, l.prior_id, t.original_id, t.hops + 1
        FROM linked l JOIN traced t ON t.order_id = l.prior_id AND t.lsn = l.link_lsn
    )
    SELECT * FROM traced
"""
