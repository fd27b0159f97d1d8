"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from rowtide.operators.envelope import extract_row_versions
from rowtide.operators.joins import lookup_join
from rowtide.operators.log_audit import _find_contiguous_offset_ranges
from rowtide.plans import replicas, reports
from rowtide.session import setting
from rowtide.shop import ORDERS
from rowtide.sources.tables import read_table
from rowtide.streaming.notifier import filter_from_committed_offsets
from tests.builders import get_final_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield


def test_ingest_reads_two_columns_parses_once_and_never_shuffles(spark, sample_dir):
    plan = get_final_plan(
        extract_row_versions(read_table(spark, sample_dir, "change_log"), ORDERS)
    )
    assert "ReadSchema: struct<topic:string,msg_value:binary>" in plan
    assert "EqualTo(topic,shop.public.orders)" in plan
    assert plan.count("StructField(payload,") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_committed_offset_filter_is_pushed_down(spark, sample_dir):
    log_df, commits_df = (
        read_table(spark, sample_dir, name)
        for name in ("change_log", "consumer_commits")
    )
    plan = get_final_plan(
        filter_from_committed_offsets(log_df, commits_df, "notifier", ORDERS.topic)
    )
    assert "GreaterThanOrEqual(log_offset," in plan


def test_current_state_uses_partial_aggregation_and_one_shuffle(spark, sample_dir):
    plan = get_final_plan(replicas.current_orders(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan and "Window" not in plan


def test_contiguous_offset_ranges_use_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_final_plan(
        _find_contiguous_offset_ranges(read_table(spark, sample_dir, "change_log"))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "msg_value" not in plan and "Join" not in plan


def test_order_history_deduplicates_with_hash_aggregate_and_prunes_before_images(
    spark, sample_dir
):
    plan = get_final_plan(replicas.order_history(spark, sample_dir))
    assert "SortAggregate" not in plan and "before_row" not in plan


def test_sales_rollup_prunes_unused_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_final_plan(reports.sales_rollup(spark, sample_dir))
    )
    assert "before_row" not in read_schema and "customer_name" not in read_schema


def test_top_products_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(reports.top_products_per_day(spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_lookup_join_uses_skew_join_when_aggregate_is_not_broadcast(spark):
    skewed_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("first_id"))
    with (
        setting(spark, "spark.sql.shuffle.partitions", "64"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"),
    ):
        assert "skew=true" in get_final_plan(lookup_join(skewed_df, lookup_df, ["key"]))
