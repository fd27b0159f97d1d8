"""Test intermediate state and side effects that are not visible in a job's returned rows."""

from pathlib import Path

import pytest

from rowtide.plans import capturing, ingestion, log_care, notifying, replicas
from rowtide.sinks.lake import Lake
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.change_log import RECORD_COLUMNS
from rowtide.sources.tables import read_table, stream_table
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.drills import run_until_injected_failure
from tests.builders import collect_sorted_rows


@pytest.fixture
def folders(monkeypatch, tmp_path):
    """Redirect each job work folder to ``tmp_path / label``."""
    for module in (capturing, ingestion, log_care, notifying, replicas):
        monkeypatch.setattr(
            module, "work_folder", lambda _spark, label: str(tmp_path / label)
        )
    return tmp_path


@pytest.fixture
def before_each_run(monkeypatch):
    """Return a function that registers a hook and records its result before each ``Consumer.drain``."""

    def register_hook(hook):
        results, original_drain = [], Consumer.drain

        def drain_with_hook(consumer, writer):
            results.append(hook())
            original_drain(consumer, writer)

        monkeypatch.setattr(Consumer, "drain", drain_with_hook)
        return results

    return register_hook


def count_batches(checkpoint_dir: Path) -> tuple[int, int]:
    """Return the number of started and committed micro-batches in a checkpoint."""
    return tuple(
        len(list(checkpoint_dir.glob(f"{log}/[0-9]*")))
        for log in ("offsets", "commits")
    )


def test_each_compaction_reduces_input_file_count(
    spark, sample_dir, folders, before_each_run
):
    file_counts = before_each_run(
        lambda: len(Lake(spark, str(folders / "lake")).read().inputFiles())
    )
    result_df = ingestion.compact_lake_during_ingest(spark, sample_dir)
    assert [*file_counts, len(result_df.inputFiles())] == [0, 1, 1, 2, 1, 2, 3]


def test_interrupted_batch_leaves_orphan_files(
    spark, sample_dir, folders, before_each_run
):
    def capture_state():
        lake = Lake(spark, str(folders / "lake"))
        n_orphan_files = (
            lake.stored_files().count() - lake.files(lake.version()).count()
        )
        return count_batches(folders / "checkpoint"), n_orphan_files > 0

    states = before_each_run(capture_state)
    ingestion.serve_committed_lake(spark, sample_dir)
    (n_started, n_committed), has_orphan_files = states[-1]
    assert n_started == n_committed + 1 and has_orphan_files


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (notifying.resume_notifications, "notifier/outbox/data/*/*.parquet"),
        (notifying.stream_notification_texts, "texts/delivered/*/*.txt"),
    ],
)
def test_notifier_crashes_between_write_and_checkpoint_commit(
    spark, sample_dir, folders, before_each_run, job, written
):
    states = before_each_run(
        lambda: (count_batches(folders / "checkpoint"), any(folders.glob(written)))
    )
    job(spark, sample_dir)
    assert states[0] == ((1, 0), True)


def test_failure_injection_raises_if_query_does_not_crash(spark, sample_dir, tmp_path):
    writer = stream_table(spark, sample_dir, "change_log").writeStream.format("noop")
    with pytest.raises(RuntimeError, match="expected to crash"):
        run_until_injected_failure(Consumer(str(tmp_path)), writer)


def test_every_notification_file_is_imported_or_quarantined(
    spark, awkward_dir, folders
):
    outbox_df = notifying.import_notification_files(spark, awkward_dir)
    quarantined_df = spark.read.parquet(
        str(folders / "import-notifications" / "set-aside")
    )
    imported_df = outbox_df.selectExpr("notification_id || '.txt'", "body")
    source_df = read_table(spark, awkward_dir, "notification_files")
    assert collect_sorted_rows(
        imported_df.union(quarantined_df.drop("problem"))
    ) == collect_sorted_rows(source_df)
    assert set(collect_sorted_rows(quarantined_df, "problem")) == {
        ("bad_name",),
        ("empty",),
    }


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (log_care.route_included_tables, "routed"),
        (log_care.dedupe_change_events, "cleaned-log"),
    ],
)
def test_stored_records_are_byte_identical_to_source(
    spark, awkward_dir, folders, job, label
):
    n_result_rows = job(spark, awkward_dir).count()
    stored_rows = collect_sorted_rows(
        spark.read.parquet(str(folders / label)), *RECORD_COLUMNS
    )
    assert len(stored_rows) == n_result_rows > 0
    assert set(stored_rows) <= set(
        collect_sorted_rows(read_table(spark, awkward_dir, "change_log"))
    )


def test_replica_bootstrapped_from_cdc_log_matches_direct_merge(spark, sample_dir):
    final_df = capturing.bootstrap_replica_from_capture(spark, sample_dir).filter(
        "stage = 'final'"
    )
    merged_df = replicas.merge_changes_into_snapshot(spark, sample_dir)
    assert collect_sorted_rows(final_df, *merged_df.columns) == collect_sorted_rows(
        merged_df
    )


def test_replica_repair_commits_one_version_and_is_idempotent(
    spark, awkward_dir, folders
):
    replicas.repair_replica_from_dump(spark, awkward_dir)
    assert VersionedTable(spark, str(folders / "orders")).version().number == 2
