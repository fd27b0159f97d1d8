"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import utc_day
from rowtide.operators.envelope import capture_delay_ms, decode, is_valid_change
from rowtide.spec import TableSpec

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# The error of a frequency estimate is at most 3.5 * row count / TRACKED_VALUES.
TRACKED_VALUES = 8_000
# Pre-merge sketches in groups of this many tasks, so no single task has to merge them all.
MERGE_FAN_IN = 256

_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def estimate_distinct_by_period(
    df: DataFrame, timestamp_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return exact row counts and approximate distinct counts per UTC day, per month and overall.

    `columns` maps each output name to the column to count. Monthly and overall estimates are
    unions of the daily sketches, so a value seen on several days is counted once.
    """
    # Hash values first, because the sketch would otherwise ignore empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(c), F.xxhash64(c)), DISTINCT_PRECISION
        ).alias(name)
        for name, c in columns.items()
    ]
    daily = (
        df.filter(F.isnotnull(timestamp_col))
        .groupBy(utc_day(timestamp_col).alias("day"))
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    merge_aggs = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
            for name in columns
        ),
    ]
    periods = F.create_map(F.lit("day"), "day", F.lit("month"), F.trunc("day", "month"))
    exploded = daily.select("*", F.explode(periods).alias("grain", "period_start"))
    overall = daily.agg(F.lit("total").alias("grain"), *merge_aggs)
    by_period = exploded.groupBy("grain", "period_start").agg(*merge_aggs)
    return by_period.unionByName(overall, allowMissingColumns=True)


def estimate_capture_latency(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Estimate commit-to-log latency percentiles per topic and day. The maximum is exact."""
    latency_ms = capture_delay_ms()
    quantiles = F.percentile_approx(
        latency_ms, list(_LATENCY_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        decode(records, spec)
        .filter(is_valid_change())
        .groupBy("topic", utc_day("log_time").alias("log_day"))
        .agg(
            F.count("*").alias("n_records"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's non-null values estimated to occur in at least `min_share` of rows."""
    string_values = df.select(*(F.col(name).cast("string") for name in columns))
    partial_sketches = (
        string_values.unpivot([], list(columns), "column_name", "value")
        .withColumn("tasks", F.floor(F.spark_partition_id() / MERGE_FAN_IN))
        .groupBy("column_name", "tasks")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES})").alias("sketch"),
            F.count("*").alias("n_rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES})").alias("sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    # At most 1 / min_share values can qualify; fetch twice as many to allow for estimation error.
    top_k = F.expr(f"approx_top_k_estimate(sketch, {2 * math.ceil(1 / min_share)})")
    return (
        merged_sketches.select(
            "column_name", "n_rows", F.inline(top_k).alias("hot_value", "approx_rows")
        )
        .filter(
            F.isnotnull("hot_value")
            & (F.col("approx_rows") >= min_share * F.col("n_rows"))
        )
        .drop("n_rows")
    )
