"""Test migrations, derived tables and their shared ledger."""

from contextlib import nullcontext

import pytest
from pyspark.errors import AnalysisException

from rowtide.operators.checksums import compute_partition_checksums
from rowtide.operators.derived import DerivedTableDefinition, refresh
from rowtide.operators.ledger import read_ledger
from rowtide.operators.migrations import (
    AddColumn,
    ChangeType,
    FillNulls,
    MigrationError,
    RenameColumn,
    Rewrite,
    MigrationStep,
    ChecksumMismatchError,
    StepFailedError,
    migrate,
    load_migration_steps,
)
from rowtide.sinks.versioned import VersionedTable
from tests.builders import frame, collect_sorted_rows

TOTALS_DEFINITION = DerivedTableDefinition(
    "totals", "SELECT day, sum(n) AS n FROM {source} GROUP BY day"
)


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.overwrite(frame(spark, "n int, text string", [(1, "5"), (None, "five")]))
    return table


@pytest.fixture
def derived(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "derived"), partition_by="day")


def test_steps_run_once_in_numeric_order_and_are_logged(table):
    steps = [
        MigrationStep(v, f"add {v}", AddColumn(f"c{len(v)}", "int", "1"))
        for v in ("1.10", "2", "1.2")
    ]
    assert migrate(table, steps) == ["1.2", "1.10", "2"]
    migrated_version = table.version()
    assert migrate(table, steps) == []
    assert table.version() == migrated_version
    ledger_df = read_ledger(table)
    assert collect_sorted_rows(ledger_df, "installed_rank", "version") == [
        (1, "1.2"),
        (2, "1.10"),
        (3, "2"),
    ]
    assert all(
        value is not None for row in collect_sorted_rows(ledger_df) for value in row
    )


def test_equivalent_version_string_does_not_reapply_step(table):
    double_values = Rewrite("SELECT n * 2 AS n FROM {table}")
    assert migrate(table, [MigrationStep("1", "double", double_values)]) == ["1"]
    assert migrate(table, [MigrationStep("01", "double", double_values)]) == []
    with pytest.raises(ChecksumMismatchError):
        migrate(table, [MigrationStep("01", "double", FillNulls("n", "0"))])


@pytest.mark.parametrize(
    ("value", "data_type", "fits"),
    [
        ("12.99", "int", False),
        ("12.00", "int", True),
        ("12.999D", "decimal(10,2)", False),
        ("12.99D", "decimal(10,2)", True),
        ("9007199254740993L", "double", False),
        ("'12.999'", "decimal(10,2)", False),
        ("' 012.5'", "decimal(10,2)", True),
        ("'0.1'", "float", True),
    ],
)
def test_change_type_rejects_lossy_casts(spark, table, value, data_type, fits):
    table.overwrite(spark.sql(f"SELECT {value} AS price UNION ALL SELECT NULL"))
    with nullcontext() if fits else pytest.raises(StepFailedError):
        migrate(table, [MigrationStep("1", "retype", ChangeType("price", data_type))])
    assert (table.read().dtypes == [("price", data_type)]) == fits


def test_failed_step_leaves_data_unchanged_and_aborts_migration(table):
    rows_before = collect_sorted_rows(table.read())
    steps = [
        MigrationStep("1", "retype", ChangeType("text", "int")),
        MigrationStep("2", "fill", FillNulls("n", "0")),
    ]
    with pytest.raises(StepFailedError):
        migrate(table, steps)
    assert collect_sorted_rows(table.read()) == rows_before
    assert collect_sorted_rows(read_ledger(table), "version", "success") == [
        ("1", False)
    ]

    cleanup_step = MigrationStep(
        "0.9", "drop words", Rewrite("SELECT * FROM {table} WHERE text <> 'five'")
    )
    assert migrate(table, [*steps, cleanup_step]) == ["0.9", "1", "2"]
    assert collect_sorted_rows(table.read()) == [(1, 5)]


def test_modified_or_duplicate_steps_are_rejected_before_any_step_runs(table):
    migrate(table, [MigrationStep("2", "fill", FillNulls("n", "0"))])
    version_before = table.version()
    earlier_step = MigrationStep("1", "rename", RenameColumn("text", "word"))
    with pytest.raises(ChecksumMismatchError):
        migrate(table, [earlier_step, MigrationStep("2", "fill", FillNulls("n", "1"))])
    with pytest.raises(MigrationError, match="share a version"):
        migrate(
            table, [earlier_step, MigrationStep("01", "again", earlier_step.change)]
        )
    assert table.version() == version_before


def test_widening_types_and_adding_null_columns_are_metadata_only(table):
    files_before = table.read().inputFiles()
    widen_step = MigrationStep("1", "widen", ChangeType("n", "bigint"))
    migrate(table, [widen_step, MigrationStep("2", "add", AddColumn("x", "date"))])
    assert table.read().inputFiles() == files_before
    assert table.read().dtypes == [("n", "bigint"), ("text", "string"), ("x", "date")]
    assert collect_sorted_rows(table.read().filter("n = 1")) == [(1, "5", None)]


def test_invalid_migration_filename_raises(tmp_path):
    (tmp_path / "V1_forgot_an_underscore.sql").write_text("SELECT * FROM {table}")
    with pytest.raises(MigrationError, match="not named like"):
        load_migration_steps(tmp_path)


def test_checksums_distinguish_nulls_whitespace_and_column_boundaries(spark):
    rows = [("", None), (None, ""), ("N", ""), ("a", "b"), ("ab", ""), ("a", "b ")]
    rows_with_day = [(day, *row) for day, row in enumerate(rows)]
    checksums_df = compute_partition_checksums(
        frame(spark, "day int, x string, y string", rows_with_day), "day"
    )
    assert len(set(collect_sorted_rows(checksums_df, "checksum"))) == len(rows)


def test_refresh_rewrites_only_changed_partitions(spark, derived):
    refresh(
        derived,
        frame(spark, "day int, n int", [(1, 1), (2, 2), (None, 3)]),
        TOTALS_DEFINITION,
    )
    (unchanged_file,) = [
        path for path in derived.read().inputFiles() if "day=1" in path
    ]
    source_df = frame(spark, "day int, n int", [(1, 1), (2, 5), (4, 4)])
    assert refresh(derived, source_df, TOTALS_DEFINITION)
    assert collect_sorted_rows(derived.read()) == [(1, 1, 1), (2, 5, 2), (4, 4, 2)]
    assert unchanged_file in derived.read().inputFiles()

    current_version = derived.version()
    assert not refresh(derived, source_df, TOTALS_DEFINITION)
    assert derived.version() == current_version


def test_invalid_definition_logs_failure_and_leaves_data_unchanged(spark, derived):
    source_df = frame(spark, "day int, n int", [(1, 1)])
    refresh(derived, source_df, TOTALS_DEFINITION)
    with pytest.raises(AnalysisException):
        refresh(
            derived,
            source_df,
            DerivedTableDefinition("broken", "SELECT missing FROM {source}"),
        )
    assert collect_sorted_rows(derived.read()) == [(1, 1, 1)]
    assert collect_sorted_rows(read_ledger(derived), "run_no", "success") == [
        (1, True),
        (2, False),
    ]
    assert not refresh(derived, source_df, TOTALS_DEFINITION)
