"""Test merges where small batches of late-arriving rows affect only some of a live table's files."""

import pytest
from pyspark.sql import functions as F

from rowtide.plans import live_tables, live_tables_sql
from rowtide.session import setting
from rowtide.sources.file_stream import Replay
from rowtide.streaming import buffered, memory
from tests.comparison import assert_matches_sql

JOBS = [
    live_tables.stream_upsert_orders,
    live_tables.stream_order_history,
    live_tables.stream_commission_totals,
    live_tables.stream_unpaid_order_alerts,
    live_tables.stream_customer_digests,
]


def bulk_then_stragglers(table, _parts):
    return Replay(
        table, F.pmod(F.xxhash64("_metadata.row_index"), F.lit(100)), [97, 98, 99]
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_late_rows_are_merged_without_rewriting_every_file(
    spark, sample_dir, monkeypatch, job
):
    monkeypatch.setattr(Replay, "as_stored", bulk_then_stragglers)
    monkeypatch.setattr(buffered, "BATCHES_PER_FOLD", 1)
    with (
        setting(spark, "spark.sql.shuffle.partitions", "36"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        result_df = job(spark, sample_dir)
    assert_matches_sql(
        result_df, sample_dir, getattr(live_tables_sql, job.__name__.upper())
    )
    assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) > 1


@pytest.mark.parametrize("job", JOBS[:2], ids=lambda job: job.__name__)
def test_result_includes_buffered_and_merged_batches(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(buffered, "BATCHES_PER_FOLD", 2)
    reference_sql = getattr(live_tables_sql, job.__name__.upper())
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, reference_sql)


@pytest.mark.parametrize("job", JOBS[2:4], ids=lambda job: job.__name__)
def test_late_rows_are_found_in_closed_buckets(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(memory, "ROWS_PER_BUCKET", 1)
    reference_sql = getattr(live_tables_sql, job.__name__.upper())
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, reference_sql)
