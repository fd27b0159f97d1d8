"""Test sliced windows and the operators built on them against native windows and brute-force results."""

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators import joins, ordered
from rowtide.operators.ordered import SlicedWindow
from rowtide.operators.quantiles import exact_percentiles
from rowtide.operators.renumbering import trace_key_changes
from rowtide.session import setting
from tests.builders import (
    change,
    make_changes_df,
    get_final_plan,
    frame,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def readings(spark):
    rng = Random(2)
    rows = [
        (
            rng.choice(["busy"] * 6 + [None, None, "", f"quiet {i // 9}"]),
            (i // 3 - 100) * 2**55,
            i % 3,
            rng.choice([None, None, None, rng.randint(-50, 50)]),
        )
        for i in range(900)
    ]
    rng.shuffle(rows)
    return frame(spark, "key string, major bigint, minor int, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
@pytest.mark.parametrize("slice_rows", [1, 7, 100, 10_000])
def test_sliced_window_matches_native_window_for_any_slice_size(
    readings, keys, slice_rows
):
    value = F.col("value")
    row_struct = F.struct("value")
    sliced_df = SlicedWindow.fit(readings, keys, ["major", "minor"], slice_rows).scan(
        readings,
        previous=ordered.previous_row("value"),
        following=ordered.next_row("value"),
        last=ordered.last_before(value),
        total=ordered.sum_before(value),
        high=ordered.max_before(value),
        low=ordered.min_before(value),
    )
    window = Window.partitionBy(*keys).orderBy("major", "minor")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = readings.select(
        "*",
        F.lag(row_struct).over(window),
        F.lead(row_struct).over(window),
        F.last(value, ignorenulls=True).over(preceding_window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.min(value).over(preceding_window),
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(expected_df)


def test_skewed_key_is_distributed_across_tasks(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id div 5) AS key", "id * id AS at"
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", "64"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        result_df = ordered.apply_sliced_window(
            skewed_df, ["key"], ["at"], n=ordered.sum_before(F.lit(1))
        )
        partition_stats = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < 300_000 / 16
    assert max(stats[2] for stats in partition_stats) == 99_999


def test_sliced_window_plans_and_runs_with_max_slices(spark):
    df = spark.range(4 * ordered.MAX_SLICES)
    window = SlicedWindow.fit(df, [], ["id"], slice_rows=4)
    assert len(window.cuts) == ordered.MAX_SLICES
    assert (
        window.scan(df, n=ordered.sum_before(F.lit(1))).filter("n <> id").count() == 0
    )


@pytest.mark.parametrize(
    "limit", ["none", "BROADCAST_BYTES", "BROADCAST_VERSIONS_PER_KEY"]
)
def test_as_of_join_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    rng = Random(3)
    keys = [None, "a", "a", "a", "b", "c"]
    times = [None, -(2**63), *range(12)]
    versions = {(rng.choice(keys[:-1]), rng.choice(times)): n for n in range(25)}
    versions["a", -(2**63)] = -1
    rows = [(n, rng.choice(keys), rng.choice(times)) for n in range(4_000)]

    def get_value_as_of(key, as_of):
        history = [
            (valid_from, v)
            for (k, valid_from), v in versions.items()
            if k == key and valid_from is not None
        ]
        candidates = (
            []
            if key is None or as_of is None
            else [pair for pair in history if pair[0] <= as_of]
        )
        return max(candidates)[1] if candidates else None

    if limit != "none":
        monkeypatch.setattr(joins, limit, 1)
    versions_df = frame(
        spark, "key string, since bigint, v int", [(*k, v) for k, v in versions.items()]
    )
    lookup = joins.AsOfLookup(versions_df, ["key"], since=F.col("since"), values=["v"])
    joined_df = lookup.attach(
        frame(spark, "n int, key string, at bigint", rows), at=F.col("at")
    )
    assert collect_sorted_rows(joined_df) == [
        (n, key, as_of, get_value_as_of(key, as_of)) for n, key, as_of in rows
    ]
    assert ("_until" in get_final_plan(joined_df)) == (limit == "none")


def test_percentiles_are_exact(spark):
    rng = Random(4)
    group_sizes = {"large": 6_000, None: 20, "single": 1}
    values_by_key = {
        key: [rng.randint(-9, 4_000) for _ in range(n)]
        for key, n in group_sizes.items()
    }
    df = frame(
        spark,
        "key string, v bigint",
        [(k, v) for k in values_by_key for v in values_by_key[k]],
    )
    result_df = exact_percentiles(
        df, ["key"], "v", {"median": 50, "p95": 95, "top": 100}
    )
    assert set(collect_sorted_rows(result_df)) == {
        (
            key,
            len(v),
            *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in (50, 95, 100)),
        )
        for key, v in values_by_key.items()
    }


def test_long_key_change_chain_with_reused_ids_resolves_to_original_id(spark):
    key_changes = [
        change(hop % 7, hop, "c", prior_id=(hop - 1) % 7) for hop in range(1, 301)
    ]
    traced_df = trace_key_changes(
        make_changes_df(spark, key_changes + key_changes[:5]), "order_id"
    )
    assert collect_sorted_rows(traced_df, "lsn", "original_id", "hops") == [
        (n, 0, n) for n in range(1, 301)
    ]
