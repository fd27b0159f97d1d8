"""End-to-end tests for the CLI."""

import pytest

from rowtide.cli import main
from rowtide.plans.index import all_jobs
from rowtide.shop import ORDERS
from rowtide.sinks.lake import Lake
from rowtide.sinks.texts import TextOutbox
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.database import SourceDatabase
from rowtide.sources.tables import SCHEMAS
from rowtide.streaming.progress import read_progress
from rowtide.streaming.replica import ReplicaTable
from tests.builders import make_envelope, frame, make_log_df, collect_sorted_rows


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    assert capsys.readouterr().out.splitlines()[::2] == list(all_jobs())


def test_run_writes_job_output(spark, sample_dir, tmp_path):
    main(
        ["run", "change_log_metrics", sample_dir, "--output", str(tmp_path / "metrics")]
    )
    assert spark.read.parquet(str(tmp_path / "metrics")).count() > 0


def test_consume_compact_and_query(spark, tmp_path, capsys):
    archive_dir = str(tmp_path / "archive")
    output_dir = str(tmp_path / "output")
    for offset, op in enumerate("cu"):
        make_log_df(spark, [make_envelope(op, price="2.50")], offset).write.mode(
            "append"
        ).parquet(archive_dir)
        main(["consume", "--archive", archive_dir, output_dir, "--once"])
    main(["compact", f"{output_dir}/lake"])
    main(["sql", f"{output_dir}/lake", "SELECT count(*), sum(price) FROM sales.orders"])

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "merged2files" in stdout and "|2|5.0|" in stdout
    assert VersionedTable(spark, f"{output_dir}/outbox").read().count() == 1
    progress = read_progress(spark, f"{output_dir}/progress")
    assert collect_sorted_rows(progress, "batch_id", "rows_written") == [(0, 1), (1, 1)]


def test_migrate_applies_sql_files_in_version_order(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.overwrite(spark.range(1, 3))
    (tmp_path / "V1.10__double.sql").write_text("SELECT id * 2 AS id FROM {table}")
    (tmp_path / "V1.2__add_one.sql").write_text("SELECT id + 1 AS id FROM {table}")
    main(["migrate", table.path, str(tmp_path)])
    assert collect_sorted_rows(table.read()) == [(4,), (6,)]


def test_migrate_rejects_lake_without_committing(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    output_dir = str(tmp_path / "output")
    make_log_df(
        spark, [make_envelope(product_name="lamp", price="2.50")]
    ).write.parquet(archive_dir)
    main(["consume", "--archive", archive_dir, output_dir, "--once"])
    lake = Lake(spark, f"{output_dir}/lake")
    initial_version = lake.version()
    (tmp_path / "V1__rename.sql").write_text(
        "SELECT id, product_name AS product FROM {table}"
    )
    with pytest.raises(TypeError, match="is a lake"):
        main(["migrate", lake.path, str(tmp_path)])
    assert lake.version() == initial_version
    assert collect_sorted_rows(lake.read(), "id", "product_name", "price") == [
        (1, "lamp", 2.5)
    ]


def test_replica_bootstraps_from_snapshot_and_applies_changes(
    spark, tmp_path, monkeypatch
):
    # Stub the JDBC read with these rows; the URL is a placeholder.
    snapshot_df = frame(
        spark, SCHEMAS["source_orders"], [{"id": n, "status": "OLD"} for n in (1, 2)]
    )
    monkeypatch.setattr(SourceDatabase, "read", lambda *_args: snapshot_df)
    archive_dir = str(tmp_path / "archive")
    output_dir = str(tmp_path / "output")
    main(["snapshot", "jdbc:postgresql://db.invalid/shop", archive_dir])
    changes = [make_envelope("d", key=2), make_envelope("c", key=3, status="NEW")]
    make_log_df(spark, changes, first_offset=2).write.mode("append").parquet(
        archive_dir
    )
    main(
        [
            "consume",
            "--archive",
            archive_dir,
            output_dir,
            "--once",
            "--replica",
            "--texts",
        ]
    )

    replica = ReplicaTable(spark, f"{output_dir}/replica", ORDERS.keys)
    assert collect_sorted_rows(
        replica.read().filter("NOT deleted"), "id", "status"
    ) == [(1, "OLD"), (3, "NEW")]
    assert TextOutbox(spark, f"{output_dir}/texts").read().count() == 1
