"""Test versioned tables, the lake and the operators that modify them."""

import json
import os
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowtide.operators import compaction
from rowtide.operators.compaction import compact, describe_file_layout
from rowtide.operators.constraints import load_requests
from rowtide.operators.merge import (
    NUM_KEY_RANGES,
    delete_keys,
    merge_changes,
    filter_by_key_ranges,
    upsert,
)
from rowtide.operators.retention import find_reclaimable_files
from rowtide.operators.state import get_current_state
from rowtide.session import setting
from rowtide.shop import ORDER_KEY, ORDERS
from rowtide.sinks.delta import DeltaLake
from rowtide.sinks.lake import Lake
from rowtide.sinks.serving import ServingTable
from rowtide.sinks.versioned import ConcurrentWriteError, VersionedTable
from rowtide.sources.tables import read_table
from tests.builders import (
    change,
    make_changes_df,
    get_final_plan,
    frame,
    collect_sorted_rows,
)


def numbers(spark, start, end, files=1):
    return spark.range(start, end, 1, files).selectExpr("id", "1L AS lsn")


def inject_failure(df):
    return df.withColumn(
        "lsn", F.expr("if(id = 7, raise_error('made-up failure'), lsn)")
    )


def get_data_files(table):
    return set(table.read().inputFiles())


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "it's a lake"))


def test_failed_write_leaves_table_unchanged(spark, table):
    version_before = table.overwrite(numbers(spark, 0, 3))
    with pytest.raises(PySparkException):
        table.overwrite(inject_failure(numbers(spark, 0, 8, files=4)))
    assert table.version() == version_before
    assert table.read().count() == 3


def test_conflicting_concurrent_write_is_rejected(spark, table):
    base_version = table.overwrite(numbers(spark, 0, 3))
    staged_version = table.stage_all(base_version, numbers(spark, 0, 1))
    table.append(numbers(spark, 3, 5))
    with pytest.raises(ConcurrentWriteError):
        table.publish(staged_version)
    assert (table.read().count(), table.read(base_version).count()) == (5, 3)


def test_append_rejects_schema_mismatch(spark, table, lake):
    table.append(numbers(spark, 0, 3))
    lake.land(numbers(spark, 0, 3))
    for write in (table.append, lake.land):
        with pytest.raises(ValueError, match="columns"):
            write(spark.range(3))


def test_partition_overwrite_affects_only_written_or_dropped_partitions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), partition_by="part")
    table.overwrite(
        frame(spark, "part string, n int", [("a b/c=%", 1), (None, 1), ("kept", 1)])
    )
    updates_df = frame(spark, "part string, n int", [("a b/c=%", 2)])
    table.publish(table.stage_partitions(table.version(), updates_df, also_drop=[None]))
    assert collect_sorted_rows(table.read()) == [("a b/c=%", 2), ("kept", 1)]

    table.append(updates_df)
    assert (compact(table), compact(table)) == (2, 0)
    assert collect_sorted_rows(table.read()) == [
        ("a b/c=%", 2),
        ("a b/c=%", 2),
        ("kept", 1),
    ]
    with pytest.raises(ValueError, match="partition_by"):
        VersionedTable(spark, str(tmp_path)).read()


def test_upsert_rewrites_only_affected_files_and_keeps_latest_rows(spark, table):
    table.overwrite(numbers(spark, 0, 40, files=4))
    files_before = get_data_files(table)
    upsert(
        table,
        frame(spark, "id long, lsn long", [(1, 5), (2, 0), (99, 1)]),
        ["id"],
        ["lsn"],
    )
    assert len(files_before & get_data_files(table)) == 3
    assert collect_sorted_rows(table.read()) == [
        (n, 5 if n == 1 else 1) for n in [*range(40), 99]
    ]


def test_key_range_filter_is_pushed_down_and_matches_all_keys(spark, table):
    table.overwrite(numbers(spark, -200, 200, files=NUM_KEY_RANGES + 8))
    keys = [-(2**63), -150, 198, 199, 2**63 - 1]
    batch_df = frame(spark, "id long, lsn long", [(key, 2) for key in keys])
    filtered_df = filter_by_key_ranges(
        table.read(), batch_df.filter("id BETWEEN -200 AND 200"), "id"
    )
    assert collect_sorted_rows(filtered_df, "id") == [(-150,), (198,), (199,)]
    assert "PushedFilters: [Or(" in get_final_plan(filtered_df)

    upsert(table, batch_df, ["id"], ["lsn"])
    expected = dict.fromkeys(range(-200, 200), 1) | dict.fromkeys(keys, 2)
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_merge_changes_is_idempotent(spark, table):
    initial_changes_df = make_changes_df(spark, [change(1, 1, "c"), change(2, 2, "c")])
    table.overwrite(get_current_state(initial_changes_df, ORDER_KEY))
    new_changes_df = make_changes_df(
        spark, [change(1, 3, "d"), change(2, 4, "u"), change(3, 5, "c")]
    )
    merge_changes(table, new_changes_df, ORDER_KEY)
    merged_version = table.version()
    merge_changes(table, new_changes_df, ORDER_KEY)
    assert table.version() == merged_version
    assert collect_sorted_rows(table.read(), "order_id", "lsn") == [(2, 4), (3, 5)]


def test_delete_keys_keeps_unaffected_files_and_leaves_replaced_files_reclaimable(
    spark, lake
):
    lake.land(numbers(spark, 0, 40, files=4))
    files_before = get_data_files(lake)
    delete_keys(lake, spark.range(2), ["id"])
    version_after_delete = lake.version()
    delete_keys(lake, spark.range(2), ["id"])
    assert lake.version() == version_after_delete
    assert len(files_before & get_data_files(lake)) == 3

    assert find_reclaimable_files(lake).count() == 0
    # Files that are staged but not yet published must not be treated as orphans.
    lake.stage_files(version_after_delete, (), numbers(spark, 50, 51))
    ((replaced_path,),) = collect_sorted_rows(
        find_reclaimable_files(lake, retention=timedelta(0)), "path"
    )
    Path(urlparse(replaced_path).path).unlink()
    serving_table = ServingTable.in_new_database(lake, "orders")
    for df in (
        lake.read(),
        serving_table.sql(f"SELECT * FROM {serving_table.sql_name}"),
    ):
        assert collect_sorted_rows(df, "id") == [(n,) for n in range(2, 40)]


def test_compaction_merges_small_files_evenly_and_skips_large_files(spark, lake):
    def make_incompressible_df(n_rows, files):
        return spark.range(0, n_rows, 1, files).selectExpr(
            "1L AS id", "xxhash64(id) AS lsn"
        )

    lake.land(make_incompressible_df(20_000, files=1))
    (large_file,) = get_data_files(lake)
    lake.land(make_incompressible_df(30_000, files=15))
    expected_rows = collect_sorted_rows(lake.read())
    pre_compaction_df = lake.read()
    assert (
        sum(
            flag
            for (flag,) in collect_sorted_rows(
                describe_file_layout(lake, 100_000), "compact"
            )
        )
        == 15
    )

    assert compact(lake, target_bytes=100_000) == 15
    assert large_file in get_data_files(lake)
    *compacted_sizes, _ = [
        size
        for (size,) in collect_sorted_rows(describe_file_layout(lake), "file_bytes")
    ]
    assert len(compacted_sizes) == 3 and min(compacted_sizes) > 50_000
    assert (
        collect_sorted_rows(lake.read())
        == collect_sorted_rows(pre_compaction_df)
        == expected_rows
    )
    assert compact(lake, target_bytes=100_000) == 0
    assert (compact(lake), len(get_data_files(lake))) == (4, 1)


@pytest.mark.parametrize("files_per_pass", [2, compaction.FILES_PER_PASS])
def test_compacted_files_keep_disjoint_id_ranges(
    spark, lake, monkeypatch, files_per_pass
):
    monkeypatch.setattr(compaction, "FILES_PER_PASS", files_per_pass)
    for start in range(0, 80_000, 20_000):
        lake.land(
            spark.range(start, start + 20_000, 1, 10).selectExpr(
                "id", "xxhash64(id) AS lsn"
            )
        )
    compact(lake, target_bytes=220_000)
    id_ranges = collect_sorted_rows(
        describe_file_layout(lake, low=F.min("id"), high=F.max("id")),
        "low",
        "high",
        "n_rows",
    )
    assert 4 <= len(id_ranges) <= 6
    assert [max_id - min_id + 1 for min_id, max_id, _ in id_ranges] == [
        n_rows for _, _, n_rows in id_ranges
    ]
    assert lake.read().count() == 80_000


def test_compacted_file_is_splittable_across_tasks(spark, lake):
    lake.land(spark.range(0, 3_000_000, 1, 8).selectExpr("id", "xxhash64(id) AS lsn"))
    serving_table = ServingTable.in_new_database(lake, "orders")
    serving_table.register()
    assert (lake.compact(), len(get_data_files(lake))) == (8, 1)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        partition_counts_df = (
            spark.table(serving_table.sql_name).groupBy(F.spark_partition_id()).count()
        )
        row_counts = [
            n_rows for (n_rows,) in collect_sorted_rows(partition_counts_df, "count")
        ]
    assert sum(row_counts) == 3_000_000 and max(row_counts) < 1_000_000


def test_metadata_size_stays_bounded_across_compactions(spark, lake):
    def get_metadata_sizes():
        view_ddl = spark.sql(f"SHOW CREATE TABLE {serving_table.sql_name}").first()[0]
        partitions_df = spark.sql(
            f"SHOW PARTITIONS {serving_table.database}.orders_files"
        )
        version_dirs = sorted(Path(urlparse(lake.path).path).glob("**/versions"))
        latest_versions = [
            json.loads(max(version_dir.glob("*.json")).read_text())
            for version_dir in version_dirs
        ]
        return (
            len(view_ddl),
            partitions_df.count(),
            *(len(str(version)) for version in latest_versions),
        )

    serving_table = ServingTable.in_new_database(lake, "orders")
    metadata_sizes = []
    for cycle in range(20):
        lake.land(numbers(spark, 2 * cycle, 2 * cycle + 2, files=2))
        serving_table.register()
        compact(lake)
        metadata_sizes.append(get_metadata_sizes())
    assert metadata_sizes[-1] == pytest.approx(metadata_sizes[2], abs=2)
    assert collect_sorted_rows(spark.table(serving_table.sql_name), "id") == [
        (n,) for n in range(40)
    ]


def test_spark_sql_reflects_deletes_and_later_appends(spark, lake):
    lake.land(numbers(spark, 0, 20, files=4))
    serving_table = ServingTable.in_new_database(lake, "orders")
    serving_table.register()
    pre_delete_df = spark.sql(f"SELECT id FROM {serving_table.sql_name}")
    delete_keys(Lake(spark, lake.path), spark.range(3), ["id"])
    assert spark.sql(f"SELECT id FROM {serving_table.sql_name}").count() == 17
    lake.land(numbers(spark, 20, 22))
    assert collect_sorted_rows(
        spark.sql(f"SELECT id FROM {serving_table.sql_name}")
    ) == [(n,) for n in range(3, 22)]
    assert pre_delete_df.count() == 20


def test_reading_with_wrong_table_type_raises(spark, lake, table):
    lake.land(numbers(spark, 0, 1))
    table.append(numbers(spark, 0, 1))
    for mismatched_table in (VersionedTable(spark, lake.path), Lake(spark, table.path)):
        with pytest.raises(TypeError, match="a lake"):
            mismatched_table.read()


def test_delta_lake_is_served_through_external_table(spark, tmp_path, monkeypatch):
    # Use Parquet in place of the Delta connector; the SQL statements are otherwise identical.
    monkeypatch.setattr(DeltaLake, "provider", "parquet")
    frame(spark, "id long, status string", [(1, None)]).write.parquet(
        str(tmp_path / "lake")
    )
    serving_table = ServingTable.in_new_database(
        DeltaLake(spark, str(tmp_path / "lake")), "orders"
    )
    serving_table.register()
    assert collect_sorted_rows(
        serving_table.sql(f"SELECT * FROM {serving_table.sql_name}")
    ) == [(1, "")]
    table_types = {
        table.tableType for table in spark.catalog.listTables(serving_table.database)
    }
    assert table_types == {"EXTERNAL", "VIEW"}


def test_delta_lake_delegates_appends_and_compaction_to_connector():
    mock_spark, mock_df = Mock(), Mock()
    lake = DeltaLake(mock_spark, "/lakes/a`b")
    lake.stream_writer(mock_df)
    lake.compact()
    mock_df.writeStream.format.assert_called_once_with("delta")
    mock_spark.sql.assert_called_once_with("OPTIMIZE delta.`/lakes/a``b`")
    with pytest.raises(ValueError, match="file size"):
        lake.compact(target_bytes=99)


def test_failed_compaction_leaves_lake_unchanged(spark, lake, monkeypatch):
    def fail_publish(*_args):
        raise OSError("made-up failure")

    lake.land(numbers(spark, 0, 8, files=4))
    files_before = get_data_files(lake)
    monkeypatch.setattr(lake, "publish", fail_publish)
    with pytest.raises(OSError, match="made-up"):
        compact(lake)
    assert (get_data_files(lake), lake.read().count()) == (files_before, 8)


def test_serving_table_reflects_appends_compaction_and_schema_evolution(spark, lake):
    serving_table = ServingTable.in_new_database(lake, "order")
    query = f"SELECT * FROM {serving_table.sql_name}"
    lake.land(numbers(spark, 0, 2, files=2))
    assert serving_table.sql(query).count() == 2
    compact(lake)
    lake.land(numbers(spark, 2, 3).withColumn("channel", F.lit("web")))
    assert collect_sorted_rows(serving_table.sql(query)) == [
        (0, 1, ""),
        (1, 1, ""),
        (2, 1, "web"),
    ]
    table_types = {
        table.tableType for table in spark.catalog.listTables(serving_table.database)
    }
    assert table_types == {"EXTERNAL", "VIEW"}


def test_serving_table_supports_relative_lake_path(spark, tmp_path):
    lake = Lake(spark, os.path.relpath(tmp_path))
    lake.land(numbers(spark, 0, 2))
    serving_table = ServingTable(lake, "by_relative_path", "orders")
    assert serving_table.sql("SELECT * FROM by_relative_path.orders").count() == 2


def test_register_rejects_table_name_used_by_another_lake(spark, lake, tmp_path):
    other_lake = Lake(spark, str(tmp_path / "other"))
    for target_lake in (lake, other_lake):
        target_lake.land(numbers(spark, 0, 1))
    serving_table = ServingTable.in_new_database(lake, "orders")
    serving_table.register()
    serving_table.register()
    with pytest.raises(ValueError, match="does not show"):
        ServingTable(other_lake, serving_table.database, "orders").register()


def test_every_request_is_loaded_or_rejected_exactly_once(
    spark, awkward_dir, table, tmp_path
):
    rejects_table = VersionedTable(spark, str(tmp_path / "rejects"))
    snapshot_df = read_table(spark, awkward_dir, "source_orders")
    table.overwrite(snapshot_df.withColumn("request_id", F.lit(None).cast("bigint")))
    requests_df = read_table(spark, awkward_dir, "order_inserts")
    load_requests(requests_df, ORDERS, table, rejects_table)
    versions_after_load = table.version(), rejects_table.version()
    load_requests(requests_df, ORDERS, table, rejects_table)

    assert (table.version(), rejects_table.version()) == versions_after_load
    processed_ids_df = (
        table.read()
        .select("request_id")
        .dropna()
        .union(rejects_table.read().select("request_id"))
    )
    assert collect_sorted_rows(processed_ids_df) == collect_sorted_rows(
        requests_df, "request_id"
    )
    assert rejects_table.read().filter("size(rules) = 0").isEmpty()
