"""Generators for small tables of edge-case test data.

All names, orders and malformed messages are synthetic. Timestamps fall on half-hour boundaries
with occasional one-microsecond jitter, so that cutoffs, deadlines and gaps are tested both exactly
at the boundary and just either side of it.
"""

from __future__ import annotations

import json
import math
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.functions.times import parse_utc
from rowtide.sources.tables import SCHEMAS

HOT_KEY_ID = 7
IDS = [0, -1, 2**63 - 1, -(2**63), 2**31, *range(1, 120)]
CUTOFF_DATES = ["02-01", "02-15", "03-01", "03-04", "03-08", "03-11", "03-18"]
NAMES = [
    None,
    "",
    " ",
    "None",
    "Zoë",
    "Zoë",
    "zoë",
    'a"b\\c',
    "x\r\ny\tz",
    "{price} %s 😀",
]
PRODUCTS = [
    None,
    "",
    "kettle",
    "Kettle",
    "kettle ",
    "￮",
    "😀",
    *(f"lamp {n}" for n in range(9)),
]
STATUSES = [None, "", "paid", "PAID ", "CANCELLED", *["PENDING", "PAID", "SHIPPED"] * 3]
PRICES = [
    None,
    "0.00",
    "-0.05",
    "0.01",
    "17.55",
    "17.55",
    "99999999.99",
    "-99999999.99",
]
QUANTITIES = [None, 0, -1, 1, 2, 3, 2**31 - 1, -(2**31)]
PRICE_TEXTS = [
    *PRICES,
    *["1,234.50", "12,50", " 7.5 ", "\t7", "7\n", "+.5", "5.", ".", "", "n/a", "1.2.3"],
    *[
        "1e2",
        "1E-2",
        "1e9",
        "0.005",
        "-0.005",
        "99999999.994",
        "99999999.995",
        "NaN",
        "-Infinity",
    ],
    *["1f", "0x10", "inf", "٣"],
]
WRONG_TYPE_VALUES = ["7", "", 1.5, True, [1], {"id": 1}, 2**63, -(2**63) - 1]


def _random_timestamp(rng: Random):
    offset = timedelta(minutes=30 * rng.randint(-60, 60))
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return (
        parse_utc(f"2024-{rng.choice(CUTOFF_DATES)}")
        + rng.choice([offset, offset, offset * 0])
        + jitter
    )


def _random_order(rng: Random) -> dict:
    price = rng.choice(PRICES)
    edge_case_dates = [
        None,
        parse_utc("1970-01-01"),
        parse_utc("1969-12-31T23:59:59.5"),
        parse_utc("2024-03-10T02:30"),
    ]
    return {
        "order_date": (
            rng.choice(edge_case_dates)
            if rng.random() < 0.2
            else _random_timestamp(rng)
        ),
        "customer_name": rng.choice(NAMES),
        "product_name": rng.choice(PRODUCTS),
        "price": price and Decimal(price),
        "quantity": rng.choice(QUANTITIES),
        "status": rng.choice(STATUSES),
    }


def _random_id(rng: Random) -> int:
    return HOT_KEY_ID if rng.random() < 0.6 else rng.choice(IDS)


def _generate_order_changes(rng: Random) -> list[dict]:
    events, latest_by_id = {}, {}
    for lsn in range(-50, 2_000):
        for order_id in {_random_id(rng), _random_id(rng)}:
            op = rng.choice("cccuuuuuudrx")
            before = (
                latest_by_id.get(order_id) if rng.random() < 0.8 else _random_order(rng)
            )
            after = rng.choice(
                [
                    before,
                    None,
                    _random_order(rng),
                    _random_order(rng),
                    _random_order(rng),
                ]
            )
            latest_by_id[order_id] = after
            events[order_id, lsn] = {
                "order_id": order_id,
                "lsn": lsn * 2**50,
                "op": op,
                "tx_id": rng.choice([None, 1, lsn // 7]),
                "commit_time": _random_timestamp(rng),
                "prior_id": _random_id(rng) if rng.random() < 0.3 else None,
                "before_row": before,
                "after_row": after,
            }
    rows = [*events.values(), *rng.choices(list(events.values()), k=400)]
    rng.shuffle(rows)
    return rows


def _random_row_image(rng: Random, order_id: int) -> object:
    order = _random_order(rng)
    order_date = order["order_date"]
    image = {
        **order,
        "id": order_id,
        "order_date": order_date
        and (order_date - parse_utc("1970-01-01")) // timedelta(microseconds=1),
        "price": rng.choice([*PRICE_TEXTS, 12, 2.5]),
        "channel": rng.choice([None, "web", 3, False, {"app": [1, None]}, []]),
        "name": order["customer_name"],
        "credit_limit": rng.choice(PRICE_TEXTS),
        "ID": 5,
    }
    if rng.random() < 0.1:
        del image[rng.choice(list(image))]
    if rng.random() < 0.06:
        image[rng.choice(["id", "order_date", "quantity"])] = rng.choice(
            WRONG_TYPE_VALUES
        )
    return rng.choice([None, "x", [], 0]) if rng.random() < 0.04 else image


def random_message(rng: Random) -> bytes | None:
    """Generate a CDC message; about a third are tombstones or deliberately malformed."""
    order_id = _random_id(rng)
    source = {
        "schema": rng.choice(["public", "public", "Public", None]),
        "table": rng.choice(["orders", "customers", "orders_archive"]),
        "lsn": rng.choice([None, "9"]) if rng.random() < 0.03 else rng.randint(-5, 60),
        "ts_ms": None if rng.random() < 0.02 else 1_708_000_000_000 + rng.randint(0, 3),
    }
    fields = [
        ("op", rng.choice([*"cccruuuuud" * 3, "C", "", None, 1])),
        ("source", source if rng.random() < 0.98 else rng.choice([None, "db"])),
        ("before", _random_row_image(rng, order_id)),
        ("after", _random_row_image(rng, order_id)),
    ]
    rng.shuffle(fields)
    json_options = {"ensure_ascii": rng.random() < 0.5, "indent": rng.choice([None, 1])}
    payload = json.dumps(dict(fields), **json_options).encode()
    envelope = b' {"schema": {}, "payload": ' + payload + b"}\n"
    if rng.random() < 0.85:
        return envelope
    return rng.choice(
        [
            *[
                None,
                None,
                b"",
                b" ",
                b"null",
                b"[]",
                b"{}",
                b'{"payload":null}',
                b'{"payload":[]}',
            ],
            *[payload, payload + b"}", b"[" + envelope + b"]", envelope + envelope],
            *[envelope + b"x", envelope + b',"a":1'],
            envelope[: rng.randrange(len(envelope) - 2)],
            envelope.replace(b'name": "', b'name": "\xed\xa0\x80\xe2\x82\xff'),
            b"\xef\xbb\xbf" + envelope,
            json.dumps(envelope.decode()).encode(),
            json.dumps(payload.decode()).encode(),
            json.dumps(json.dumps(envelope.decode())).encode(),
        ]
    )


def _generate_change_log(rng: Random) -> list[dict]:
    partition_sizes = {
        ("orders", 0): 3_000,
        ("orders", 1): 400,
        ("customers", 0): 300,
        ("Orders", 2): 1,
    }
    rows = []
    for (table, partition), size in partition_sizes.items():
        offset = rng.choice([-70, 0, 2**40])
        for _ in range(size):
            offset += 1 if rng.random() < 0.99 else rng.choice([2, 3, 64, 65, 10**6])
            rows.append(
                {
                    "topic": f"shop.public.{table}",
                    "log_partition": partition,
                    "log_offset": offset,
                    "log_time": _random_timestamp(rng),
                    "msg_key": rng.choice(
                        [None, b"", b"\xff", str(_random_id(rng)).encode()]
                    ),
                    "msg_value": random_message(rng),
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_offset_commits(rng: Random, change_log: list[dict]) -> list[dict]:
    return [
        {
            "group_name": rng.choice(["notifier", "Notifier", "lake", "crm"]),
            "topic": rng.choice([record["topic"]] * 5 + ["unknown"]),
            "log_partition": record["log_partition"],
            "next_offset": record["log_offset"]
            + rng.choice([0, 0, 1, 1, 2**41, -(2**41)]),
            "committed_at": parse_utc(f"2024-{rng.choice(CUTOFF_DATES[:3])}"),
        }
        for record in rng.choices(change_log, k=80)
    ]


def _generate_lake_rows(rng: Random, changes: list[dict]) -> list[dict]:
    rows = []
    for change in changes:
        if change["after_row"] and rng.random() < 0.9:
            price = change["after_row"]["price"]
            price = None if price is None else float(price)
            if rng.random() < 0.05:
                price = rng.choice([math.nan, math.inf, 1e8, 1.005, -2.675, 17.554])
            batch_no = rng.choice([-3, 0, 1, 2, 2, 2, 2**40])
            row = {**change["after_row"], "price": price}
            rows.append({**row, "id": change["order_id"], "batch_no": batch_no})
    return rows


def _generate_requests(rng: Random) -> list[dict]:
    return [
        {
            **_random_order(rng),
            "request_id": request_id,
            "received_at": _random_timestamp(rng),
            "id": rng.choice([None, 500, rng.choice(IDS), rng.randint(200, 300)]),
            "customer_name": rng.choice([*NAMES, "😀" * 100, "a" * 100 + " "]),
            "status": rng.choice([*STATUSES, "s" * 20, "s" * 21]),
            "price": rng.choice([*PRICE_TEXTS, *PRICES * 4]),
            "quantity": rng.choice([*QUANTITIES, 2**31, -(2**31) - 1]),
            "omitted": rng.choice(
                [None, [], ["status"], [None, "order_date"], ["Status"]]
            ),
        }
        for request_id in rng.sample(range(-300, 300), 600)
    ]


def _generate_message_files(rng: Random) -> list[dict]:
    name_templates = [
        *["018d0000-{:04x}-7abc-8def-0123456789ab.txt"] * 4,
        "00000000-{:04x}-7abc-bdef-0123456789ab.txt",
        "ffffffff-{:04x}-7abc-8def-0123456789ab.txt",
        "018d0000-{:04x}-4abc-8def-0123456789ab.txt",
        "018d0000-{:04x}-7abc-cdef-0123456789ab.txt",
        "018D0000-{:04x}-7abc-8def-0123456789ab.txt",
        "018d0000-{:04x}-7abc-8def-0123456789ab.txt\n",
        "018d0000-{:04x}-7abc-8def-0123456789ab.txt.bak",
        "{}",
    ]
    names = [rng.choice(name_templates).format(i) for i in range(80)]
    names += [
        f"e677d21f-{millis}-7abc-8def-0123456789ab.txt" for millis in ("dbff", "dc00")
    ]
    bodies = [
        "",
        "cut sho",
        "two\nlines",
        "Customer None ordered None for None at None",
    ]
    return [{"file_name": name, "body": rng.choice(bodies)} for name in names]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    changes = _generate_order_changes(rng)
    change_log = _generate_change_log(rng)
    old_snapshot = {
        key: {"id": key, **_random_order(rng)} for key in rng.sample(IDS, 60)
    }
    new_snapshot = {
        key: row for key, row in old_snapshot.items() if rng.random() < 0.85
    }
    new_snapshot |= {
        key: {"id": key, **_random_order(rng)} for key in rng.sample(IDS, 10)
    }
    rates = [
        {
            "rate_id": rate_id,
            "product_name": rng.choice(PRODUCTS[:-2]),
            "valid_from": rng.choice(
                [None, parse_utc("1970-01-01"), *[_random_timestamp(rng)] * 8]
            ),
            "rate": rng.choice(
                [None, Decimal("0.0005"), Decimal("0.125"), Decimal("-9.9999")]
            ),
        }
        for rate_id in rng.sample(range(200), 200)
    ]
    balances = [None, 0.0, -0.004, 1.005, -2.675, 1e15, 1e16, math.nan, math.inf]
    customers = [
        {
            "c_custkey": key,
            "c_name": rng.choice(NAMES),
            "c_acctbal": rng.choice(balances),
        }
        for key in IDS
    ]
    return {
        "change_log": change_log,
        "consumer_commits": _generate_offset_commits(rng, change_log),
        "order_changes": changes,
        "source_orders_prev": list(old_snapshot.values()),
        "source_orders": list(new_snapshot.values()),
        "lake_orders": _generate_lake_rows(rng, changes),
        "notification_files": _generate_message_files(rng),
        "order_inserts": _generate_requests(rng),
        "commission_rates": rates,
        "customer": customers,
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet, empty if no rows are given. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
