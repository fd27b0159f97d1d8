"""Test column expressions against expected values computed in Python."""

import uuid
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rowtide.functions.amounts import parse_amount
from rowtide.functions.identifiers import uuid7, uuid7_millis
from rowtide.functions.json_text import is_json_object, json_string_content
from rowtide.functions.text import Template, replace_newlines
from rowtide.functions.times import (
    format_utc,
    from_epoch_millis,
    parse_utc,
    utc_day,
    utc_month,
)
from rowtide.shop import PRICE
from tests.builders import frame, collect_sorted_rows


def evaluate(spark, sql_type, values, column_fn):
    input_df = frame(spark, f"place int, value {sql_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            input_df.select("place", column_fn(F.col("value")))
        )
    ]


def test_parse_amount_strips_commas_and_rounds_half_up(spark):
    expected = {
        "1,234.50": "1234.50",
        "12,50": "1250",
        " -0.005 ": "-0.01",
        "+.5e1": "5",
        "99999999.994": "99999999.99",
        "0.00499999999999999999999999999999999999999999": "0",
        "1e-999999999": "0",
        "0e999": "0",
    }
    parsed = evaluate(spark, "string", expected, lambda text: parse_amount(text, PRICE))
    assert parsed == [Decimal(value) for value in expected.values()]


@pytest.mark.parametrize("target", [PRICE, DoubleType()], ids=str)
def test_parse_amount_returns_null_for_non_numeric_text(spark, target):
    texts = [
        None,
        "",
        "abc",
        "$1",
        "1f",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "1.2.3",
        "e5",
        "inf",
        "٣",
    ]
    assert set(
        evaluate(spark, "string", texts, lambda text: parse_amount(text, target))
    ) == {None}


def test_out_of_range_amounts_parse_as_double_but_not_decimal(spark):
    texts = ["Infinity", "1e999999999999", "99999999.995"]
    as_double = evaluate(
        spark, "string", texts, lambda text: parse_amount(text, DoubleType())
    )
    assert as_double == [float("inf"), float("inf"), 99999999.995]
    assert set(
        evaluate(spark, "string", texts, lambda text: parse_amount(text, PRICE))
    ) == {None}


def test_date_functions_use_utc_before_epoch_and_across_dst_transitions(spark):
    timestamps = [
        parse_utc(base_time) + timedelta(microseconds=offset_micros)
        for base_time in (
            "1970-01-01",
            "1500-03-01",
            "2024-03-01",
            "2024-03-10T02:30",
            "2024-11-03T04",
        )
        for offset_micros in (-1, 0, 999_999)
    ]
    assert evaluate(spark, "timestamp", timestamps, utc_day) == [
        ts.date() for ts in timestamps
    ]
    expected_months = [ts.date().replace(day=1) for ts in timestamps]
    assert evaluate(spark, "timestamp", timestamps, utc_month) == expected_months
    expected_strings = [ts.strftime("%Y-%m-%d %H:%M:%S") for ts in timestamps]
    assert evaluate(spark, "timestamp", timestamps, format_utc) == expected_strings


def test_from_epoch_millis_returns_null_on_overflow(spark):
    assert evaluate(spark, "bigint", [0, 2**62], from_epoch_millis) == [
        parse_utc("1970-01-01"),
        None,
    ]


def test_template_inserts_values_literally(spark):
    template = Template("{{{name}}} is 100%", null_text="?")
    rendered = evaluate(
        spark,
        "string",
        ["{name} %s $1", None, "a\r\nb"],
        lambda name: replace_newlines(template.render({"name": name})),
    )
    assert rendered == ["{{name} %s $1} is 100%", "{?} is 100%", "{a  b} is 100%"]


@pytest.mark.parametrize("text", ["{unknown}", "{name:>5}", "{name!r}", "{}"])
def test_template_rejects_invalid_placeholders(spark, text):
    with pytest.raises(ValueError, match="placeholder"):
        Template(text, null_text="").render({"name": F.lit("x")})


def test_uuid7_is_valid_deterministic_and_time_ordered(spark):
    events_df = spark.range(600).selectExpr(
        "1704067200000 + id div 3 AS millis", "id % 2 AS key"
    )
    with_ids_df = events_df.withColumn(
        "identifier", uuid7(F.col("millis"), F.col("key"))
    )
    rows = collect_sorted_rows(
        with_ids_df.select(
            "identifier", "millis", "key", uuid7_millis(F.col("identifier"))
        )
    )
    for identifier, millis, _key, decoded_millis in rows:
        parsed = uuid.UUID(identifier)
        assert (str(parsed), parsed.version, parsed.variant) == (
            identifier,
            7,
            uuid.RFC_4122,
        )
        assert parsed.int >> 80 == millis == decoded_millis
    assert [row[1] for row in rows] == sorted(row[1] for row in rows)
    assert len({row[0] for row in rows}) == len({row[1:3] for row in rows}) == 400


def test_json_functions_require_exactly_one_valid_value(spark):
    valid_objects = [" {}\n", '{"a":[1,{"b":null}],"a":2}']
    invalid_objects = [
        None,
        "",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "[]",
        '"{}"',
    ]
    results = evaluate(spark, "string", valid_objects + invalid_objects, is_json_object)
    assert results == [True] * len(valid_objects) + [False] * len(invalid_objects)
    strings = [' "a\\"b\\u00e9" ', '""', '"a","b"', '"a', "5"]
    assert evaluate(spark, "string", strings, json_string_content) == [
        'a"bé',
        "",
        None,
        None,
        None,
    ]
