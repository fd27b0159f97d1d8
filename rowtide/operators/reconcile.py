"""Reconciliation of captured changes against source snapshots and the data lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.changes import deduplicate_events
from rowtide.operators.joins import lookup_join
from rowtide.operators.merge import AffectedFiles
from rowtide.operators.state import latest_versions
from rowtide.session import cached
from rowtide.sinks.versioned import VersionedTable


def compare_rows(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Compare two tables with a full outer join, returning the `left_df` columns and a `finding`.

    `labels` gives the four `finding` values, in order: left only, right only, different, and same.
    """
    left_only, right_only, different, same = labels
    image = F.struct(*(name for name in right_df.columns if name not in keys))
    right_images = right_df.select(*keys, image.alias("_there"))
    joined = left_df.withColumn("_here", image).join(right_images, list(keys), "full")
    left_row = F.col("_here")
    right_row = F.col("_there")
    finding = F.when(right_row.isNull(), left_only).when(left_row.isNull(), right_only)
    finding = finding.when(left_row.eqNullSafe(right_row), same).otherwise(different)
    return joined.select(*left_df.columns, finding.alias("finding"))


def repair_from_dump(
    replica: VersionedTable,
    snapshot: DataFrame,
    keys: Sequence[str],
    snapshot_time: datetime,
) -> None:
    """Repair a replica to match a source snapshot, skipping keys changed since `snapshot_time`.

    The replica must store `deleted` flags and each key's last `commit_time`; otherwise a later
    delete would be undone. Only files containing mismatched rows are rewritten, in a single table
    version. Nothing is written if there are no mismatches.
    """
    fields = [name for name in snapshot.columns if name not in keys]
    stored = replica.read()
    joined = stored.join(
        snapshot.select(*keys, F.struct(*fields).alias("_dumped")), list(keys), "full"
    )
    actual = F.when(~F.col("deleted"), F.struct(*fields))
    expected = F.col("_dumped")
    is_newer = F.coalesce(F.col("commit_time") >= snapshot_time, F.lit(False))
    mismatched = joined.filter(~is_newer & ~actual.eqNullSafe(expected))
    corrections = {
        "deleted": expected.isNull(),
        **{name: expected[name] for name in fields},
    }
    with cached(mismatched.withColumns(corrections).select(*stored.columns)) as repairs:
        if repairs.count():
            repair_keys = repairs.select(*keys)
            affected = AffectedFiles(
                replica, lambda df: lookup_join(df, repair_keys, keys, "left_semi")
            )
            affected.replace_with(
                lookup_join(affected.rows, repair_keys, keys, "left_anti").unionByName(
                    repairs
                )
            )


def find_replica_differences(
    changes: DataFrame, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose state, rebuilt from `changes`, differs from a source snapshot.

    `finding` is `missing` (not in the replica), `extra` (only in the replica) or `different`, with
    the columns listed in `differing_fields`. `last_lsn` identifies the key's last change as a
    starting point for debugging.
    """
    fields = [name for name in snapshot.columns if name not in keys]
    replica = latest_versions(changes, keys).select(
        *keys,
        F.when(~F.col("deleted"), F.struct(*fields)).alias("rebuilt"),
        F.col("lsn").alias("last_lsn"),
    )
    joined = replica.join(
        snapshot.select(*keys, F.struct(*fields).alias("dumped")), list(keys), "full"
    )
    actual = F.col("rebuilt")
    expected = F.col("dumped")
    finding = F.when(actual.isNull(), "missing").when(expected.isNull(), "extra")
    differing_fields = (
        F.when(~actual[name].eqNullSafe(expected[name]), name) for name in fields
    )
    return joined.filter(~actual.eqNullSafe(expected)).select(
        *keys,
        finding.otherwise("different").alias("finding"),
        F.when(finding.isNull(), F.concat_ws(",", *differing_fields)).alias(
            "differing_fields"
        ),
        "last_lsn",
    )


def find_lake_discrepancies(
    changes: DataFrame, lake: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys for which the lake does not contain exactly one row per captured version.

    Lake values are cast to the source types before comparison. Both sides are counted in a single
    aggregation rather than joined, because a row that alternates between two states produces
    identical versions.
    """
    row_schema = changes.schema["after_row"].dataType
    captured = deduplicate_events(changes.filter(F.isnotnull("after_row")), keys)
    stored = lake.select(
        *keys, *(F.col(f.name).try_cast(f.dataType) for f in row_schema), F.lit(False)
    )
    version_counts = (
        captured.select(*keys, "after_row.*", F.lit(True).alias("captured"))
        .union(stored)
        .groupBy(*keys, *row_schema.names)
        .agg(
            F.count_if("captured").alias("due"),
            F.count_if(~F.col("captured")).alias("held"),
        )
    )
    count_diff = F.col("due") - F.col("held")
    key_counts = version_counts.groupBy(*keys).agg(
        F.sum("due").alias("expected_rows"),
        F.sum("held").alias("lake_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
    )
    return key_counts.filter(F.col("missing_rows") + F.col("surplus_rows") > 0)
