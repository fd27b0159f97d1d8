"""Test decoding and encoding of CDC messages. The malformed messages are synthetic."""

import json
import re
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
)

from rowtide.operators import dead_letters
from rowtide.operators.capture import diff_snapshots, build_initial_log
from rowtide.operators.envelope import (
    AFTER_IMAGE_ONLY,
    decode,
    extract_row_versions,
    decode_valid_changes,
)
from rowtide.operators.log_audit import field_inventory, offset_gaps
from rowtide.operators.log_cleanup import deduplicate_events, compact_by_message_key
from rowtide.operators.state import build_replica_from_log
from rowtide.shop import ORDERS
from rowtide.sources.change_log import filter_by_topic
from rowtide.sources.tables import read_table
from rowtide.spec import Field, TableSpec
from tests.awkward_tables import random_message
from tests.builders import (
    START_TIME,
    make_envelope,
    get_final_plan,
    frame,
    make_log_df,
    collect_sorted_rows,
)

STOCK_SPEC = TableSpec(
    "depot",
    "public",
    "stock",
    keys=("site", "shelf"),
    fields=(
        Field("site", StringType()),
        Field("counted_on", DateType()),
        Field("shelf", IntegerType()),
        Field("worth", DecimalType(12, 3)),
        Field("sealed", BooleanType()),
    ),
)


def _reject_json_constant(constant):
    raise ValueError(constant)


def _fits_signed_int(value, bits):
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def classify_in_python(message):
    if message is None:
        return "tombstone"
    try:
        document = json.loads(message.decode(), parse_constant=_reject_json_constant)
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    if not isinstance(document, dict):
        return "bad_json"
    payload = document.get("payload")
    if not isinstance(payload, dict):
        return "no_payload"
    image_bits = {"id": 64, "order_date": 64, "quantity": 32}
    for section, bit_widths in (
        ("before", image_bits),
        ("after", image_bits),
        ("source", {"lsn": 64, "ts_ms": 64}),
    ):
        fields = payload[section] = (
            {} if payload.get(section) is None else payload[section]
        )
        if not isinstance(fields, dict):
            return "mistyped"
        if any(
            fields.get(k) is not None and not _fits_signed_int(fields[k], bit_widths[k])
            for k in bit_widths
        ):
            return "mistyped"
    if payload.get("op") not in ("c", "r", "u", "d"):
        return "bad_op"
    if payload["before" if payload["op"] == "d" else "after"].get("id") is None:
        return "no_key"
    if payload["source"].get("lsn") is None or payload["source"].get("ts_ms") is None:
        return "no_position"
    return "sound"


def test_verdicts_match_python_parser_on_fuzzed_messages(spark):
    rng = Random(5)
    fuzz_bytes = [
        b"",
        b"{",
        b"}",
        b"[",
        b"]",
        b",",
        b'"',
        b":",
        b"\\",
        b"0",
        b"-",
        b"\0",
        b"\xc3",
    ]

    def maybe_corrupt(message):
        if not message or rng.random() < 0.3:
            return message
        position = rng.randrange(len(message))
        return (
            message[:position]
            + rng.choice(fuzz_bytes)
            + message[position + rng.randint(0, 2) :]
        )

    messages = [maybe_corrupt(random_message(rng)) for _ in range(20_000)]
    decoded_df = decode(make_log_df(spark, messages), ORDERS)
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(decoded_df, "log_offset", "verdict")
    ]
    mismatches = [
        (msg, v)
        for msg, v in zip(messages, verdicts, strict=True)
        if v != classify_in_python(msg)
    ]
    assert not mismatches
    assert len(set(verdicts)) == 9


def test_type_mismatch_nulls_only_affected_fields(spark):
    log_df = make_log_df(
        spark, [make_envelope(quantity={"id": 9}, order_date="today", status="PAID")]
    )
    fields = [
        "verdict",
        "after.id",
        "after.quantity",
        "after.order_date",
        "after.status",
        "lsn",
    ]
    assert collect_sorted_rows(decode(log_df, ORDERS, AFTER_IMAGE_ONLY), *fields) == [
        ("mistyped", 1, None, None, "PAID", 10)
    ]


@pytest.mark.parametrize("name", ['"price": ', '"pr\\u0069ce"\n:'])
def test_number_in_string_field_is_preserved_verbatim(spark, name):
    prices = ["19.90", "12345678.90", "1e2", "-0", "1E+400", "0.10000000000000000001"]
    template = make_envelope(status='"price": 1.50,', price="#").decode()
    messages = [
        template.replace('"price": "#"', name + price).encode()
        for price in [*prices, "01.5"]
    ]
    decoded_df = decode(make_log_df(spark, messages), ORDERS, AFTER_IMAGE_ONLY)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            decoded_df, "log_offset", "after.price", "after.status"
        )
    ] == [
        *((price, '"price": 1.50,') for price in prices),
        (None, None),
    ]


@pytest.mark.parametrize(
    "name",
    [
        '"price":',
        '"price":\t\r\n ',
        '"price" :',
        '"\\u0070rice":',
        '"product_\\u006Eame":',
    ],
)
def test_detects_unquoted_number_despite_key_escapes_or_whitespace(spark, name):
    message = make_envelope(note="#").replace(b'"note": "#"', f"{name}-19.90".encode())
    decoded_df = decode(make_log_df(spark, [message]), ORDERS, AFTER_IMAGE_ONLY)
    assert collect_sorted_rows(
        decoded_df.selectExpr("coalesce(after.price, after.product_name)")
    ) == [("-19.90",)]


def test_skips_rewrite_when_string_fields_have_no_unquoted_numbers(spark, monkeypatch):
    monkeypatch.setattr(
        F, "regexp_replace", lambda *_: F.raise_error("rewritten").cast("string")
    )
    log_df = make_log_df(
        spark,
        [make_envelope(customer_name="Zoë", price="19.90", quantity=2, status=None)],
    )
    actual = collect_sorted_rows(
        decode(log_df, ORDERS, AFTER_IMAGE_ONLY),
        "verdict",
        "after.customer_name",
        "after.price",
    )
    assert actual == [("sound", "Zoë", "19.90")]


def test_deduplication_keeps_first_delivery_without_regex_scan(spark):
    messages = [
        make_envelope("u"),
        make_envelope("c", price=19.9),
        make_envelope(op=1.5),
        make_envelope("d", key=2),
    ]
    deduplicated_df = deduplicate_events(make_log_df(spark, messages), ORDERS)
    assert not re.search("regexp_replace|RLIKE", get_final_plan(deduplicated_df))
    actual = collect_sorted_rows(deduplicated_df, "id", "op", "deliveries", "msg_value")
    assert actual == [(1, "u", 2, messages[0]), (2, "d", 1, messages[3])]


def test_valid_changes_preserve_numeric_literals_in_string_keys_and_images(spark):
    log_df = make_log_df(
        spark, [make_envelope(site="#", shelf=1, status="#").replace(b'"#"', b"1.50")]
    )
    assert collect_sorted_rows(
        decode_valid_changes(log_df, STOCK_SPEC.on_topic(ORDERS.topic)), "site"
    ) == [("1.50",)]
    assert collect_sorted_rows(
        decode_valid_changes(log_df, ORDERS, AFTER_IMAGE_ONLY), "after_row.status"
    ) == [("1.50",)]


def test_message_cannot_spoof_parser_end_sentinel(spark):
    previous_plan = get_final_plan(
        decode(make_log_df(spark, [make_envelope()]), ORDERS)
    )
    sentinels = {"_frame_end", *re.findall(r'\{"(_\w+)":true\}', previous_plan)}
    assert len(sentinels) > 1
    for sentinel in sentinels:
        messages = [make_envelope() + f',{{"{sentinel}":true}}]}} junk'.encode()]
        messages.append(f'{{"{sentinel}":"x",'.encode() + make_envelope()[1:])
        decoded_df = decode(make_log_df(spark, messages), ORDERS)
        assert collect_sorted_rows(decoded_df, "log_offset", "verdict") == [
            (0, "bad_json"),
            (1, "sound"),
        ]


def test_row_versions_include_every_keyed_after_image(spark):
    messages = [
        make_envelope("c", status="new"),
        make_envelope("c", status="new"),
        make_envelope("?", lsn=None, status="odd"),
        make_envelope("u", status="caf#").replace(b"#", b"\xe9"),
        *[
            make_envelope("d"),
            None,
            make_envelope(key=None),
            make_envelope()[:-1],
            make_envelope() + b"!",
        ],
    ]
    statuses = collect_sorted_rows(
        extract_row_versions(make_log_df(spark, messages), ORDERS), "status"
    )
    assert statuses == [("caf�",), ("new",), ("new",), ("odd",)]


def test_duplicate_json_key_counts_once_with_last_value(spark):
    messages = [
        b'{"payload":{"after":{"id":"x","note":{"a":1,"a":2},"id":1,"huge":1e999,"gone":null}}}'
    ]
    inventory = field_inventory(make_log_df(spark, messages), ORDERS)
    assert collect_sorted_rows(inventory, "field_name", "json_type", "n_records") == [
        ("gone", "null", 1),
        ("huge", "number", 1),
        ("id", "number", 1),
        ("note", "object", 1),
    ]


def test_composite_key_table_round_trips_through_diff_encoding_and_replication(spark):
    schema = (
        "site string, counted_on date, shelf int, worth decimal(12,3), sealed boolean"
    )
    unchanged_row = ("Å\n\x01", date(1969, 12, 31), 1, Decimal("-0.125"), None)
    old_df = frame(
        spark,
        schema,
        [unchanged_row, ("b", None, 1, None, True), ("b", None, 2, None, None)],
    )
    new_df = frame(
        spark,
        schema,
        [unchanged_row, ("b", None, 1, Decimal(3), False), ("", None, 2, None, None)],
    )
    changes = diff_snapshots(old_df, new_df, STOCK_SPEC.keys)
    assert collect_sorted_rows(changes, "op") == [("c",), ("d",), ("u",)]

    changes_with_lsn = changes.withColumns(
        {"lsn": F.lit(6).cast("bigint"), "commit_time": F.lit(START_TIME)}
    )
    log_df = build_initial_log(
        old_df, changes_with_lsn, STOCK_SPEC, taken_at=START_TIME, snapshot_lsn=5
    )
    assert collect_sorted_rows(log_df, "log_offset") == [
        (offset,) for offset in range(7)
    ]
    assert collect_sorted_rows(
        build_replica_from_log(log_df, STOCK_SPEC), *new_df.columns
    ) == collect_sorted_rows(new_df)


def test_quarantine_and_replay_account_for_all_non_tombstone_records(
    spark, awkward_dir, tmp_path
):
    records = filter_by_topic(
        read_table(spark, awkward_dir, "change_log"), ORDERS.topic
    )
    split = dead_letters.quarantine(records, ORDERS, str(tmp_path / "split"))
    stored_df = split.accepted.union(split.quarantined.drop("reason"))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        records.filter("msg_value IS NOT NULL")
    )

    replay = dead_letters.replay(split.quarantined, ORDERS, str(tmp_path / "replay"))
    recovered_df = decode(replay.accepted.select(*records.columns), ORDERS)
    assert set(collect_sorted_rows(recovered_df, "verdict")) == {("sound",)}
    unrepaired_df = split.quarantined.join(
        recovered_df, ["log_partition", "log_offset"], "left_anti"
    )
    assert collect_sorted_rows(replay.quarantined) == collect_sorted_rows(
        unrepaired_df, *split.quarantined.columns
    )


def test_log_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = compact_by_message_key(read_table(spark, awkward_dir, "change_log"))
    assert collect_sorted_rows(
        compact_by_message_key(compacted_df)
    ) == collect_sorted_rows(compacted_df)


def test_duplicate_record_does_not_mask_offset_gap(spark):
    log_df = (
        make_log_df(spark, [None] * 2)
        .union(make_log_df(spark, [None]))
        .union(make_log_df(spark, [None], 3))
    )
    assert collect_sorted_rows(offset_gaps(log_df), "gap_start", "gap_end") == [(2, 2)]


def test_table_spec_rejects_key_missing_from_fields():
    with pytest.raises(ValueError, match="key"):
        TableSpec("shop", "public", "t", ("id",), (Field("name", StringType()),))
