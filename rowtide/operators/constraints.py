"""Apply the source table's defaults and constraints to incoming rows.

A request has a unique `request_id`, `received_at`, the table's columns as the application sent
them (decimals as strings, integers as 64-bit) and `omitted`, the names of the columns left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from rowtide.functions.amounts import is_numeric, to_decimal
from rowtide.operators.columns import all_not_null, matching_labels
from rowtide.operators.joins import lookup_join
from rowtide.session import materialize
from rowtide.sinks.versioned import VersionedTable
from rowtide.spec import Default, Field, TableSpec


def apply_defaults(requests: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill omitted columns with their defaults. Explicit nulls are preserved."""

    def fill_default(field: Field) -> Column:
        default = (
            F.col("received_at")
            if field.default is Default.NOW
            else F.lit(field.default)
        )
        if field.name not in requests.columns:
            return default
        return F.when(F.array_contains("omitted", field.name), default).otherwise(
            F.col(field.name)
        )

    return requests.withColumns(
        {f.name: fill_default(f) for f in spec.fields if f.default is not None}
    )


def _cast_to_column_type(field: Field) -> Column:
    """Cast a raw value to its column's type, returning null if the cast fails."""
    raw_value = F.col(field.name)
    if isinstance(field.data_type, DecimalType):
        return to_decimal(raw_value.cast("string"), field.data_type)
    return raw_value.try_cast(field.data_type)


def _build_value_rules(spec: TableSpec) -> dict[str, Column]:
    """Map each row-level validation rule to a condition that is true when it is violated."""
    rules = {f"null_{name}": F.isnull(name) for name in spec.keys}
    for field in spec.fields:
        raw_value = F.col(field.name)
        cast_is_null = _cast_to_column_type(field).isNull()
        if field.max_length is not None:
            rules[f"long_{field.name}"] = F.length(raw_value) > field.max_length
        if isinstance(field.data_type, DecimalType):
            is_number = is_numeric(raw_value.cast("string"))
            rules[f"bad_{field.name}"] = ~is_number
            rules[f"{field.name}_overflow"] = is_number & cast_is_null
        elif isinstance(field.data_type, IntegralType):
            rules[f"{field.name}_overflow"] = raw_value.isNotNull() & cast_is_null
    return rules


def _check_constraints(
    requests: DataFrame, existing_df: DataFrame, spec: TableSpec, repeated: Column
) -> DataFrame:
    """Add a `rules` array of violations. `repeated` decides which requests count as duplicates."""
    validated_df = requests.withColumn(
        "rules", matching_labels(_build_value_rules(spec))
    )
    request_keys = validated_df.select(
        *spec.keys,
        "request_id",
        F.when(F.size("rules") == 0, F.col("request_id")).alias("clean"),
    )
    existing_keys = existing_df.select(*spec.keys, F.lit(True).alias("taken"))
    key_stats = (
        request_keys.unionByName(existing_keys, allowMissingColumns=True)
        .filter(all_not_null(spec.keys))
        .groupBy(*spec.keys)
        .agg(
            F.count("request_id").alias("n_claims"),
            F.min("clean").alias("first_clean"),
            F.bool_or("taken").alias("taken"),
        )
    )
    conflicts = key_stats.filter(
        (F.col("n_claims") > 1) | (F.col("taken") & (F.col("n_claims") > 0))
    )
    key_name = "_".join(spec.keys)
    key_violations = matching_labels(
        {f"existing_{key_name}": F.col("taken"), f"repeated_{key_name}": repeated}
    )
    return lookup_join(validated_df, conflicts, spec.keys).select(
        *requests.columns, F.concat("rules", key_violations).alias("rules")
    )


def find_violations(
    requests: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row per request and violated `rule`. All requests sharing a key are reported."""
    validated_df = _check_constraints(
        requests, existing_df, spec, repeated=F.col("n_claims") > 1
    )
    return validated_df.select(
        "request_id", F.explode("rules").alias("rule"), *spec.keys
    )


def load_requests(
    requests: DataFrame, spec: TableSpec, table: VersionedTable, rejects: VersionedTable
) -> None:
    """Append valid requests to `table`, with their `request_id`, and invalid ones to `rejects`.

    Only the first valid request per key is accepted. Requests already in either table are skipped,
    so the load is idempotent and safe to retry, even after a failure between the two writes.
    """
    base_version = table.version()
    existing_df = table.read(base_version)
    processed_ids = existing_df.select("request_id").dropna()
    if rejects.version().number:
        processed_ids = processed_ids.union(rejects.read().select("request_id"))
    new_requests = apply_defaults(requests, spec).join(
        processed_ids, "request_id", "left_anti"
    )
    validated_df = _check_constraints(
        new_requests,
        existing_df,
        spec,
        repeated=F.col("request_id") > F.col("first_clean"),
    )
    validated_df = materialize(validated_df, "requests")
    if validated_df.isEmpty():
        return

    rejects.append(validated_df.filter(F.size("rules") > 0))
    accepted_df = validated_df.filter(F.size("rules") == 0).select(
        *(_cast_to_column_type(field).alias(field.name) for field in spec.fields),
        "request_id",
    )
    table.publish(table.stage_files(base_version, (), table.arrange(accepted_df)))
