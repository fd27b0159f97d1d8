"""Test lake jobs with nondeterministic file names, sizes or timings."""

import pytest

from rowtide.plans import ingestion, ingestion_sql, lake_care, lake_care_sql
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_file_layout_has_one_file_per_write(spark, data_dir):
    layout_df = lake_care.lake_file_layout(spark, data_dir)
    file_stats_df = layout_df.select("batch_no", "n_rows", "min_id", "max_id")
    assert_matches_sql(file_stats_df, data_dir, lake_care_sql.ROWS_PER_LAKE_WRITE)
    files = collect_sorted_rows(layout_df, "file_name", "file_bytes", "compact")
    assert len({name for name, _, _ in files}) == len(files)
    assert all(size > 0 and needs_compaction for _, size, needs_compaction in files)


def test_compaction_reduces_file_count_and_preserves_control_totals(spark, data_dir):
    report_df = lake_care.compact_lake(spark, data_dir)
    metrics_by_stage = {
        stage: metrics for stage, *metrics in collect_sorted_rows(report_df)
    }
    (totals,) = run_sql(data_dir, lake_care_sql.LAKE_CONTROL_TOTALS).to_pylist()
    n_writes = run_sql(data_dir, lake_care_sql.ROWS_PER_LAKE_WRITE).num_rows
    assert metrics_by_stage == {
        "before": [n_writes, *totals.values()],
        "after": [1, *totals.values()],
        "rerun": [1, *totals.values()],
    }


def test_adhoc_queries_reflect_each_incremental_load(spark, data_dir):
    results_df = lake_care.adhoc_sql_over_lake(spark, data_dir)
    row_counts = [
        count
        for _, count in collect_sorted_rows(
            results_df.groupBy("after_delivery").sum("n_versions")
        )
    ]
    assert row_counts[0] < row_counts[1] < row_counts[2]
    final_df = results_df.filter("after_delivery = 3").drop("after_delivery")
    assert_matches_sql(final_df, data_dir, lake_care_sql.SERVED_STATUS_OVERVIEW)


def test_batch_metrics_reconcile_with_change_log_and_lake(spark, data_dir):
    batch_metrics = (
        ingestion.stream_ingest_progress(spark, data_dir).toArrow().to_pydict()
    )
    offsets = run_sql(data_dir, ingestion_sql.PARSE_CHANGE_EVENTS)[
        "log_offset"
    ].to_pylist()
    n_rows = run_sql(data_dir, ingestion_sql.STREAM_ORDERS_TO_LAKE).num_rows
    assert sorted(batch_metrics["batch_id"]) == [0, 1, 2]
    assert sum(batch_metrics["records_read"]) == len(offsets)
    assert sum(batch_metrics["rows_written"]) == n_rows
    assert sum(batch_metrics["rows_dropped"]) == len(offsets) - n_rows
    assert max(batch_metrics["last_offset"]) == max(offsets)
    assert min(batch_metrics["duration_ms"]) > 0
