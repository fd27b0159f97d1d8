"""Log filtering, deduplication and compaction. Retained records keep their bytes and offsets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowtide.operators.changes import first_per_key, last_per_key
from rowtide.operators.envelope import parse_payload, decode_valid_changes
from rowtide.sources.change_log import PARTITION, POSITION_COLUMNS
from rowtide.spec import TableSpec


def filter_by_source_table(records_df: DataFrame, tables: Collection[str]) -> DataFrame:
    """Return the records from the given `schema.table` names, adding `table_name` and `op`.

    The source table is read from the payload, not the topic. Other fields are not validated.
    """
    source_schema = StructType().add("schema", StringType()).add("table", StringType())
    payload_schema = StructType().add("source", source_schema).add("op", StringType())
    table_name = F.concat("payload.source.schema", F.lit("."), "payload.source.table")
    messages_df = parse_payload(records_df, payload_schema).filter("is_utf8")
    with_table_df = messages_df.select(
        *records_df.columns, table_name.alias("table_name"), "payload.op"
    )
    return with_table_df.filter(F.col("table_name").isin(list(tables)))


def deduplicate_events(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the first valid record for each of a table's events, with a `deliveries` count."""
    changes_df = decode_valid_changes(records_df, spec).drop("commit_time")
    return first_per_key(
        changes_df, [*spec.keys, "lsn"], POSITION_COLUMNS, deliveries=F.count("*")
    )


def compact_by_message_key(records_df: DataFrame) -> DataFrame:
    """Keep each key's latest record per partition unless it is a tombstone. Values are not parsed."""
    keyed_df = records_df.filter(F.isnotnull("msg_key"))
    latest_df = last_per_key(keyed_df, [*PARTITION, "msg_key"], ["log_offset"])
    return latest_df.filter(F.isnotnull("msg_value")).select(*records_df.columns)
