"""Decode CDC messages. All functions support batch and streaming input and require no shuffle.

A message is `{"payload": {"before": IMAGE, "after": IMAGE, "source": {...}, "op": OP}}`. A record
with a null value is a tombstone: it follows a delete and has no payload.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowtide.functions.json_text import parse_json_object
from rowtide.functions.times import from_epoch_millis
from rowtide.functions.wire import from_wire, get_wire_type
from rowtide.operators.changes import DELETE, OPS
from rowtide.operators.columns import all_not_null
from rowtide.sources.change_log import filter_by_topic
from rowtide.spec import Field, TableSpec

AFTER_IMAGE_ONLY = ("after",)
BOTH_IMAGES = ("before", "after")


def parse_payload(
    records: DataFrame, payload_schema: StructType, keep_spelling: bool = True
) -> DataFrame:
    """Parse each message's payload using `payload_schema`. Invalid UTF-8 is replaced with U+FFFD.

    Adds `is_utf8` (null for a tombstone), `is_object` (the value is one complete JSON object),
    `flawless` (additionally, no parsed field has a type mismatch) and `payload`, which is null
    unless the message is an object containing a payload object.
    """
    text = F.expr("if(is_utf8, string(msg_value), make_valid_utf8(string(msg_value)))")
    message = parse_json_object(
        text, StructType().add("payload", payload_schema), keep_spelling
    )
    # Use a generator to avoid re-parsing: Spark would otherwise copy the parse into every filter.
    return (
        records.selectExpr("*", "is_valid_utf8(string(msg_value)) AS is_utf8")
        .select("*", F.inline(F.array(message)))
        .selectExpr(
            "* EXCEPT (fields)", "if(is_object, fields.payload, NULL) AS payload"
        )
    )


def _image_schema(spec: TableSpec, whole: bool) -> StructType:
    """Build the row image schema, limited to the fields needed for validation unless `whole`.

    Non-key string fields accept any JSON value, so they do not affect validation.
    """
    wire_fields = [
        StructField(field.name, get_wire_type(field.data_type)) for field in spec.fields
    ]
    return StructType(
        [
            f
            for f in wire_fields
            if whole or f.name in spec.keys or f.dataType != StringType()
        ]
    )


def _key_sql(name: str) -> str:
    """Return SQL for a raw key column. For deletes, it is read from the before image."""
    return f"if(op = '{DELETE}', before.`{name}`, after.`{name}`)"


def _validation_status_sql(spec: TableSpec) -> str:
    missing_key_sql = " OR ".join(f"{_key_sql(name)} IS NULL" for name in spec.keys)
    return f"""
        CASE WHEN is_utf8 IS NULL THEN 'tombstone'
             WHEN NOT is_utf8 THEN 'bad_utf8'
             WHEN NOT is_object THEN 'bad_json'
             WHEN payload IS NULL THEN 'no_payload'
             WHEN NOT flawless THEN 'mistyped'
             WHEN op IS NULL OR op NOT IN {OPS} THEN 'bad_op'
             WHEN {missing_key_sql} THEN 'no_key'
             WHEN lsn IS NULL OR commit_ms IS NULL THEN 'no_position'
             ELSE 'sound'
        END
    """


def decode(
    records: DataFrame,
    spec: TableSpec,
    images: Collection[str] = (),
    with_origin: bool = False,
    keep_spelling: bool = True,
) -> DataFrame:
    """Add `op`, `lsn`, `commit_ms`, `before`, `after` and a `verdict` to every record.

    Values stay in wire format. Missing or mistyped fields become null without affecting the rest,
    and unknown fields are ignored. `verdict` is `sound`, `tombstone` or the first validation error.
    To avoid unnecessary parsing, non-key string fields are read only for the given `images`.
    `with_origin` adds the transaction's `tx_id` and an `in_snapshot` flag for the initial snapshot.
    Disabling `keep_spelling` is faster, but an unquoted 19.90 in a string field becomes "19.9".
    """
    source_schema = StructType().add("lsn", LongType()).add("ts_ms", LongType())
    metadata_exprs = []
    if with_origin:
        source_schema.add("txId", LongType()).add("snapshot", StringType())
        metadata_exprs.append("payload.source.txId AS tx_id")
        metadata_exprs.append("payload.source.snapshot <=> 'true' AS in_snapshot")
    payload_schema = (
        StructType()
        .add("op", StringType())
        .add("source", source_schema)
        .add("before", _image_schema(spec, "before" in images))
        .add("after", _image_schema(spec, "after" in images))
    )
    parsed_df = parse_payload(records, payload_schema, keep_spelling).selectExpr(
        "*",
        "payload.op",
        "payload.source.lsn",
        "payload.source.ts_ms AS commit_ms",
        "payload.before",
        "payload.after",
        *metadata_exprs,
    )
    return parsed_df.selectExpr(
        "* EXCEPT (is_utf8, is_object, flawless, payload)",
        f"{_validation_status_sql(spec)} AS verdict",
    )


def is_valid_change() -> Column:
    """Return whether a decoded record is a valid change event."""
    return F.expr("verdict = 'sound'")


def is_tombstone() -> Column:
    """Return whether a decoded record is a tombstone (has a null value)."""
    return F.expr("verdict = 'tombstone'")


def is_rejected() -> Column:
    """Return whether a decoded record failed validation. Tombstones are never rejected."""
    return F.expr("verdict NOT IN ('sound', 'tombstone')")


def key_columns(spec: TableSpec) -> list[Column]:
    """Return the typed primary key columns of a decoded record."""
    return [
        from_wire(F.expr(_key_sql(f.name)), f.data_type).alias(f.name)
        for f in spec.key_fields
    ]


def message_keys(spec: TableSpec) -> list[Column]:
    """Parse the typed primary key columns from `msg_key`, which is also set on tombstones."""
    key_schema = StructType(
        [StructField(f.name, get_wire_type(f.data_type)) for f in spec.key_fields]
    )
    parsed_key = F.from_json(
        F.col("msg_key").cast("string"), StructType().add("payload", key_schema)
    )
    return [
        from_wire(parsed_key["payload"][f.name], f.data_type).alias(f.name)
        for f in spec.key_fields
    ]


def commit_time() -> Column:
    """Return the source database's commit timestamp for a decoded record."""
    return from_epoch_millis(F.col("commit_ms")).alias("commit_time")


def capture_delay_ms() -> Column:
    """Return the milliseconds between a decoded record's commit and its arrival in the log."""
    return F.try_subtract(F.unix_millis("log_time"), "commit_ms")


def _decode_fields(
    image: str, fields: Iterable[Field], exact: bool = True
) -> list[Column]:
    return [
        from_wire(
            F.expr(f"{image}.`{field.name}`"), field.data_type, exact=exact
        ).alias(field.name)
        for field in fields
    ]


def _decode_row_image(image: str, spec: TableSpec) -> Column:
    return F.when(
        F.isnotnull(image), F.struct(*_decode_fields(image, spec.value_fields))
    )


def decode_valid_changes(
    records: DataFrame, spec: TableSpec, images: Collection[str] = ()
) -> DataFrame:
    """Decode a table's valid records into typed changes, keeping the original record columns."""
    image_cols = [
        _decode_row_image(image, spec).alias(f"{image}_row") for image in images
    ]
    # A valid op is always a letter, so only images and keys can have a number in a string field.
    has_text = bool(images) or any(
        get_wire_type(f.data_type) == StringType() for f in spec.key_fields
    )
    decoded_df = decode(
        filter_by_topic(records, spec.topic), spec, images, keep_spelling=has_text
    )
    valid_df = decoded_df.filter(is_valid_change())
    return valid_df.select(
        *records.columns, *key_columns(spec), "lsn", "op", commit_time(), *image_cols
    )


def decode_keyed_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a log published by this library into typed changes, including `in_snapshot`.

    Keys are read from `msg_key`, so a change is kept even if its row image is missing.
    """
    messages = filter_by_topic(records, spec.topic).filter(F.isnotnull("msg_value"))
    after_row = _decode_row_image("after", spec).alias("after_row")
    decoded_df = decode(messages, spec, AFTER_IMAGE_ONLY, with_origin=True)
    return decoded_df.select(
        *message_keys(spec), "lsn", "op", commit_time(), after_row, "in_snapshot"
    )


def extract_after_images(
    decoded_df: DataFrame,
    spec: TableSpec,
    lineage: Sequence[Column | str] = (),
    exact: bool = False,
) -> DataFrame:
    """Return a typed row for each after image with a non-null key, even from invalid records.

    The `lineage` columns come first. Decimals become doubles unless `exact` is set.
    """
    row_versions = decoded_df.filter(
        all_not_null(f"after.`{name}`" for name in spec.keys)
    )
    return row_versions.select(*lineage, *_decode_fields("after", spec.fields, exact))


def extract_row_versions(
    records: DataFrame, spec: TableSpec, lineage: Sequence[Column | str] = ()
) -> DataFrame:
    """Extract a table's data lake rows from a log: one per insert, snapshot read or update.

    Deletes, tombstones and unparseable messages are dropped; redeliveries are not deduplicated.
    Only the after image is parsed, so `lineage` can use record columns but not message fields.
    """
    payload_schema = StructType().add("after", _image_schema(spec, whole=True))
    messages = parse_payload(filter_by_topic(records, spec.topic), payload_schema)
    return extract_after_images(
        messages.selectExpr("*", "payload.after"), spec, lineage
    )
