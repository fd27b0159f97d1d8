"""Change log audits: volumes, offset gaps, consumer lag, out-of-order events and schema drift.

A table's topic usually has one partition, so no check sends a whole partition to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from rowtide.operators.changes import (
    DELETE,
    INSERT,
    SNAPSHOT_READ,
    UPDATE,
    has_op,
    last_per_key,
)
from rowtide.operators.columns import flatten_with_prefix
from rowtide.operators.envelope import (
    decode,
    is_rejected,
    is_valid_change,
    is_tombstone,
    parse_payload,
    decode_valid_changes,
)
from rowtide.operators.joins import AsOfLookup, lookup_join
from rowtide.operators.ordered import max_before, next_row, apply_sliced_window
from rowtide.session import materialize, setting
from rowtide.sources.change_log import PARTITION, POSITION_COLUMNS, filter_by_topic
from rowtide.spec import TableSpec

_OP_COUNTS = {
    "n_inserts": INSERT,
    "n_reads": SNAPSHOT_READ,
    "n_updates": UPDATE,
    "n_deletes": DELETE,
}

# Maps variant type names to JSON types. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def compute_partition_metrics(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return record counts by type, offset range and bytes per partition, validating with `spec`."""
    return (
        decode(records_df.withColumn("n_bytes", F.octet_length("msg_value")), spec)
        .groupBy(*PARTITION)
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_tombstone()).alias("n_tombstones"),
            *(
                F.count_if(is_valid_change() & has_op(op)).alias(name)
                for name, op in _OP_COUNTS.items()
            ),
            F.count_if(is_rejected()).alias("n_rejected"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.zeroifnull(F.sum("n_bytes")).alias("value_bytes"),
        )
    )


def _find_contiguous_offset_ranges(records_df: DataFrame) -> DataFrame:
    """Return contiguous offset ranges that together cover all records.

    A single aggregation groups the records into buckets of 4,096 offsets, and each bucket is split
    at its own gaps. The log is therefore read once, and a bucket without gaps yields a single row.
    """
    entry = F.struct(
        F.col("log_offset").alias("offset"), F.col("log_time").alias("time")
    )
    buckets = records_df.groupBy(*PARTITION, F.shiftright("log_offset", 12))
    buckets = buckets.agg(F.sort_array(F.collect_set(entry)).alias("entries"))

    def find_boundaries(step: int) -> Column:
        def is_boundary(entry: Column, index: Column) -> Column:
            return ~(F.get("entries", index + step).offset - entry.offset).eqNullSafe(
                step
            )

        return F.filter("entries", is_boundary)

    bounds = F.arrays_zip(find_boundaries(-1), find_boundaries(1))
    ranges_df = buckets.select(*PARTITION, F.inline(bounds).alias("first", "last"))
    fields = ("offset", "time")
    return ranges_df.select(
        *PARTITION,
        *flatten_with_prefix("first", fields, "first_"),
        *flatten_with_prefix("last", fields, "last_"),
    )


def offset_gaps(records_df: DataFrame) -> DataFrame:
    """Return each offset gap within a partition, with the log times of the adjacent records."""
    ranges_df = materialize(_find_contiguous_offset_ranges(records_df), "offset-runs")
    next_range = next_row("first_offset", "first_time")
    paired_df = apply_sliced_window(
        ranges_df, PARTITION, ["first_offset"], resumed=next_range
    )
    range_end = F.col("last_offset")
    next_start = F.col("resumed.first_offset")
    return paired_df.filter(next_start - 1 > range_end).select(
        *PARTITION,
        (range_end + 1).alias("gap_start"),
        (next_start - 1).alias("gap_end"),
        (next_start - 1 - range_end).alias("n_missing"),
        F.col("last_time").alias("time_before"),
        F.col("resumed.first_time").alias("time_after"),
    )


def get_committed_offsets(commits_df: DataFrame) -> DataFrame:
    """Return each consumer group's latest `next_offset` per partition, even if it was rewound."""
    latest_df = last_per_key(
        commits_df, ["group_name", *PARTITION], ["committed_at", "next_offset"]
    )
    return latest_df.drop("committed_at")


def compute_consumer_lag(commits_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count the unconsumed records for each consumer group and partition.

    The committed offsets split a partition into ranges. Each record is counted once, in its range,
    however many groups have yet to consume it. A group's lag is the sum of the counts from its
    committed offset onward.
    """
    committed_df = get_committed_offsets(commits_df)
    range_starts_df = committed_df.select(*PARTITION, "next_offset").distinct()
    range_lookup = AsOfLookup(
        range_starts_df, PARTITION, since=F.col("next_offset"), values=["next_offset"]
    )
    offsets_df = records_df.select(*PARTITION, "log_offset", "log_time")
    with_range_df = range_lookup.attach(offsets_df, at=F.col("log_offset"))
    range_stats_df = with_range_df.groupBy(*PARTITION, "next_offset").agg(
        F.count("*").alias("n_records"),
        F.min("log_time").alias("oldest"),
        F.max("log_offset").alias("last_offset"),
    )
    # These windows process at most two rows per consumer group, not the partition's records.
    partition_window = Window.partitionBy(*PARTITION)
    backlog_window = partition_window.orderBy(F.desc_nulls_last("next_offset"))
    lag_df = committed_df.unionByName(range_stats_df, allowMissingColumns=True).select(
        *committed_df.columns,
        (F.max("last_offset").over(partition_window) + 1).alias("end_offset"),
        F.zeroifnull(F.sum("n_records").over(backlog_window)).alias("n_waiting"),
        F.min("oldest").over(backlog_window).alias("oldest_waiting"),
    )
    return lag_df.filter(F.isnotnull("group_name"))


def find_out_of_order_changes(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return valid records that arrived after a newer change to the same key in their partition.

    `newest_lsn` is the LSN of the newer change. `redelivered` is true for duplicate deliveries.
    """
    changes_df = decode_valid_changes(records_df, spec).select(
        *POSITION_COLUMNS, *spec.keys, "op", "lsn"
    )
    changes_df = materialize(changes_df, "arrivals")
    keys = ["log_partition", *spec.keys]
    windowed_df = apply_sliced_window(
        changes_df, keys, ["log_offset"], newest_lsn=max_before(F.col("lsn"))
    )
    late_df = windowed_df.filter(F.col("lsn") < F.col("newest_lsn"))
    first_offsets_df = changes_df.groupBy(*keys, "lsn").agg(
        F.min("log_offset").alias("first_offset")
    )
    return lookup_join(late_df, first_offsets_df, [*keys, "lsn"], "inner").select(
        *late_df.columns,
        (F.col("first_offset") < F.col("log_offset")).alias("redelivered"),
    )


def _json_type(variant_type: Column) -> Column:
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(
        type_map[F.coalesce(variant_type, F.lit("VOID"))], F.lit("number")
    )


def field_inventory(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """List each field name and JSON type in a table's after images, and whether it is in `spec`.

    As elsewhere in decoding, duplicate JSON keys resolve to the last value. This requires a
    session config, so the result is materialized eagerly before the config is restored.
    """
    payload_schema = StructType().add("after", VariantType())
    messages_df = parse_payload(
        filter_by_topic(records_df, spec.topic), payload_schema
    ).filter("is_utf8")
    after_image = F.col("payload.after").try_cast(MapType(StringType(), VariantType()))
    fields_df = messages_df.select(
        "log_time", F.explode(after_image).alias("field_name", "value")
    )
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    grouped_fields = fields_df.groupBy(
        "field_name", _json_type(variant_type).alias("json_type")
    )
    inventory_df = grouped_fields.agg(
        F.col("field_name").isin(spec.names).alias("known"),
        F.count("*").alias("n_records"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
    )
    with setting(
        records_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return materialize(inventory_df, "field-inventory")
