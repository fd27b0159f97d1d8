"""Incremental refresh of derived tables when their source data or definition changes."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators import ledger
from rowtide.operators.checksums import (
    UNCHANGED,
    compare_checksums,
    compute_partition_checksums,
)
from rowtide.session import cached
from rowtide.sinks.versioned import Version, VersionedTable

_DEFINITION_CHECKSUM_KEY = "definition_checksum"
_SOURCE_CHECKSUMS_KEY = "source_checksums"


@dataclass(frozen=True)
class DerivedTableDefinition:
    """A SQL query over `{source}` that keeps the partition column and never mixes partitions."""

    description: str
    query: str

    @property
    def checksum(self) -> str:
        """The checksum of the query text."""
        return ledger.compute_checksum(self.query)

    def build(self, source_df: DataFrame, run_no: int) -> DataFrame:
        """Apply the query to `source_df` and record the run number in `built_in_run`."""
        derived_df = source_df.sparkSession.sql(self.query, source=source_df)
        return derived_df.withColumn("built_in_run", F.lit(run_no))


def refresh(
    table: VersionedTable,
    source_df: DataFrame,
    definition: DerivedTableDefinition,
    run_no: int | None = None,
) -> bool:
    """Refresh a partitioned table from its source and return whether anything was written.

    A new or changed definition triggers a full rebuild. Otherwise only partitions whose source
    checksum differs are rebuilt, and those missing from the source are dropped. The rows, the new
    checksums and a ledger entry are published together.
    """
    base_version = table.version()
    run_no = run_no or ledger.next_run_no(base_version)
    with cached(
        compute_partition_checksums(source_df, table.partition_by)
    ) as checksums:
        definition_changed = (
            base_version.notes.get(_DEFINITION_CHECKSUM_KEY) != definition.checksum
        )
        stale_partitions = (
            ()
            if definition_changed
            else _find_stale_partitions(table, base_version, checksums)
        )
        if not definition_changed and not stale_partitions:
            return False

        def stage_refresh() -> Version:
            if definition_changed:
                staged_version = table.stage_all(
                    base_version, definition.build(source_df, run_no)
                )
            else:
                derived_df = definition.build(
                    _filter_partitions(source_df, table.partition_by, stale_partitions),
                    run_no,
                )
                staged_version = table.stage_partitions(
                    base_version, derived_df, also_drop=stale_partitions
                )
            checksum_dir = f"checksums/{uuid.uuid4()}"
            checksums.hint("rebalance").write.parquet(f"{table.path}/{checksum_dir}")
            notes = {
                **staged_version.notes,
                _DEFINITION_CHECKSUM_KEY: definition.checksum,
                _SOURCE_CHECKSUMS_KEY: checksum_dir,
            }
            return replace(staged_version, notes=notes)

        ledger.attempt(
            table,
            base_version,
            stage_refresh,
            description=definition.description,
            checksum=definition.checksum,
            run_no=run_no,
        )
    return True


def _find_stale_partitions(
    table: VersionedTable, base_version: Version, checksums: DataFrame
) -> list[str | None]:
    """Return new, changed and removed partition values as strings, at most one per directory."""
    checksum_path = f"{table.path}/{base_version.notes[_SOURCE_CHECKSUMS_KEY]}"
    stored_checksums = table.spark.read.schema(checksums.schema).parquet(checksum_path)
    comparison_df = compare_checksums(stored_checksums, checksums, table.partition_by)
    stale_df = comparison_df.filter(F.col("state") != UNCHANGED)
    return [
        value
        for (value,) in stale_df.select(
            F.col(table.partition_by).cast("string")
        ).collect()
    ]


def _filter_partitions(
    source_df: DataFrame, partition_col: str, values: Collection[str | None]
) -> DataFrame:
    matches_value = (
        F.col(partition_col)
        .cast("string")
        .isin([value for value in values if value is not None])
    )
    return source_df.filter(
        matches_value | F.isnull(partition_col) if None in values else matches_value
    )
