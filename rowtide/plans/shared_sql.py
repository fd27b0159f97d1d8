"""DuckDB SQL fragments shared by the `*_sql` modules. Each table is a view of the same name."""

ORDER_FIELDS = "order_date, customer_name, product_name, price, quantity, status"

_ORDER_INTEGERS = {"id": "BIGINT", "order_date": "BIGINT", "quantity": "INTEGER"}

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

# Regexes for hex-encoded UTF-8, matching incomplete multibyte prefixes and complete characters.
_UTF8_CONTINUATION_BYTE = "[89AB][0-9A-F]"
_UTF8_THREE_BYTE_PREFIX = (
    f"(?:E0[AB][0-9A-F]|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89][0-9A-F])"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"(?:F0[9AB][0-9A-F]|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48[0-9A-F])"
)
_UTF8_CHARACTER = f"[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F]|{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}"
_UTF8_TOKEN = f"{_UTF8_CHARACTER}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|{_UTF8_THREE_BYTE_PREFIX}|.."


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_period(unit: str, timestamp: str) -> str:
    """Return SQL that truncates a timestamp to its UTC second, hour or month."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))"


def utc_midnight(day: str) -> str:
    """Return a timestamp literal for midnight UTC at the start of `day`."""
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


def amount(prefix: str = "") -> str:
    """Return SQL for exact price * quantity, 0 if either is null. `prefix` is e.g. `after_row.`."""
    price = f"try_cast(CAST({prefix}price AS VARCHAR) AS DECIMAL(10, 2))"
    return f"coalesce(CAST({price} AS DECIMAL(24, 2)) * {prefix}quantity, 0)"


def cast_money(total: str, scale: int = 2) -> str:
    """Return SQL that casts a total to a maximum-precision decimal, treating null as 0."""
    return f"CAST(coalesce({total}, 0) AS DECIMAL(38, {scale}))"


def whole(total: str) -> str:
    """Return SQL that casts a total to BIGINT, treating null as 0."""
    return f"CAST(coalesce({total}, 0) AS BIGINT)"


def parse_amount(text: str, sql_type: str) -> str:
    """Return SQL that parses an amount from message text, ignoring commas."""
    pattern = NUMBER_PATTERN + (
        "| *[+-]?(NaN|Infinity) *" if sql_type == "DOUBLE" else ""
    )
    cleaned = f"replace({text}, ',', '')"
    return f"if(regexp_full_match({cleaned}, '{pattern}'), try_cast({cleaned} AS {sql_type}), NULL)"


def build_decode_query(
    relation: str, image_integer_types: dict[str, str] = _ORDER_INTEGERS
) -> str:
    """Build a query that adds decoded message fields to `relation`, plus a `reason` if invalid."""
    integer_fields = {
        "lsn": ("source.lsn", "BIGINT"),
        "commit_ms": ("source.ts_ms", "BIGINT"),
    }
    string_fields = {"op": "op"}
    for image in ("before", "after"):
        for name, sql_type in image_integer_types.items():
            integer_fields[f"{image}_{name}"] = (f"{image}.{name}", sql_type)
        for name in ("customer_name", "product_name", "price", "status"):
            string_fields[f"{image}_{name}"] = f"{image}.{name}"

    def json_type(path: str) -> str:
        return f"coalesce(json_type(doc, '$.payload.{path}'), 'NULL')"

    select_exprs = [
        f"doc ->> '$.payload.{path}' AS {name}" for name, path in string_fields.items()
    ] + [
        f"if({json_type(path)} IN ('BIGINT', 'UBIGINT'), "
        f"try_cast(doc ->> '$.payload.{path}' AS {sql_type}), NULL) AS {name}"
        for name, (path, sql_type) in integer_fields.items()
    ]
    type_mismatches = [
        f"{json_type(path)} NOT IN ('NULL', 'OBJECT')"
        for path in ("before", "after", "source")
    ]
    type_mismatches += [
        f"({json_type(path)} <> 'NULL' AND {name} IS NULL)"
        for name, (path, _) in integer_fields.items()
    ]
    return f"""
        WITH texts AS (
            SELECT *, coalesce(try(decode(msg_value)), decode(unhex(array_to_string(
                [if(regexp_full_match(piece, '{_UTF8_CHARACTER}'), piece, 'EFBFBD')
                 FOR piece IN regexp_extract_all(hex(msg_value), '{_UTF8_TOKEN}')], '')))) AS msg_text
            FROM {relation}
        ), documents AS (
            SELECT *, if(json_valid(msg_text), msg_text, NULL) AS doc FROM texts
        ), members AS (
            SELECT *, {", ".join(select_exprs)} FROM documents
        )
        SELECT *, if(op = 'd', before_id, after_id) AS id,
               CASE WHEN msg_value IS NULL THEN 'tombstone'
                    WHEN try(decode(msg_value)) IS NULL THEN 'bad_utf8'
                    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                    WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
                    WHEN {" OR ".join(type_mismatches)} THEN 'mistyped'
                    WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
                    WHEN if(op = 'd', before_id, after_id) IS NULL THEN 'no_key'
                    WHEN lsn IS NULL OR commit_ms IS NULL THEN 'no_position'
               END AS reason
        FROM members
    """


def typed_after_image_columns(price_type: str) -> str:
    """Return a select list of the six typed order fields in a decoded message's after image."""
    return f"""
        make_timestamp(after_order_date) AS order_date, after_customer_name AS customer_name,
        after_product_name AS product_name, {parse_amount("after_price", price_type)} AS price,
        after_quantity AS quantity, after_status AS status
    """


def latest_events_subquery(condition: str = "true") -> str:
    """Return a subquery for each order's latest event among those matching `condition`."""
    return f"""(
        SELECT * FROM order_changes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1
    )"""


def existing_orders_subquery(condition: str = "true") -> str:
    """Return a subquery for orders that exist after applying the events matching `condition`."""
    return f"(SELECT order_id, lsn, after_row.* FROM {latest_events_subquery(condition)} WHERE op <> 'd')"


def commission_rate_subquery(order_alias: str) -> str:
    """Return a scalar subquery for the commission rate of the order aliased as `order_alias`."""
    return f"""(
        SELECT rate FROM commission_rates r
        WHERE r.product_name = {order_alias}.product_name AND r.valid_from <= {order_alias}.order_date
          AND rate IS NOT NULL
        ORDER BY valid_from DESC, rate_id DESC LIMIT 1
    )"""


EVENTS = "(SELECT DISTINCT * FROM order_changes)"
MESSAGES = f"({build_decode_query('change_log')})"
ORDER_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE topic = 'shop.public.orders')"
VALID_ORDER_MESSAGES = f"(SELECT * FROM {ORDER_MESSAGES} WHERE reason IS NULL)"
LATEST_MESSAGE_PER_ID = "row_number() OVER (PARTITION BY id ORDER BY lsn DESC, log_partition DESC, log_offset DESC) = 1"
