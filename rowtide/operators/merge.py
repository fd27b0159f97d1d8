"""Copy-on-write row-level operations on stored tables.

Each operator first finds the files that contain an affected row, reading only the required
columns, then rewrites just those files and commits the result as one version. The source is
cached and counted beforehand so that Spark has accurate size statistics and can broadcast a small
source instead of shuffling the target table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowtide.operators.changes import last_per_key
from rowtide.operators.columns import any_of
from rowtide.operators.joins import lookup_join
from rowtide.operators.state import latest_versions
from rowtide.session import cached
from rowtide.sinks.versioned import (
    CommitMetadata,
    Version,
    VersionedTable,
    aggregate_by_file,
    count_files,
    collect_file_names,
)

# Number of key ranges used for data skipping. Applies only to tables with more files than this.
NUM_KEY_RANGES = 32

_KEEP_ROW_COL = "_stays"


def filter_by_key_ranges(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Filter `target_df` to a few ranges of an integer key that cover all keys in `source_df`.

    Unlike a join, range predicates are pushed down to the scan. In a table clustered by the key,
    a batch of recent rows and a few old ones therefore skips all the files in between.
    """
    is_integer = isinstance(source_df.schema[key].dataType, IntegralType)
    if not is_integer or count_files(target_df) <= NUM_KEY_RANGES:
        return target_df
    min_key, max_key = source_df.agg(F.min(key), F.max(key)).first()
    width = ((max_key or 0) - (min_key or 0)) // NUM_KEY_RANGES + 1
    by_range = source_df.dropna(subset=key).groupBy(
        F.call_function("div", F.col(key), F.lit(width))
    )
    key_ranges = by_range.agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    ).collect()
    predicates = [
        F.col(key).between(key_range.low, key_range.high) for key_range in key_ranges
    ]
    return target_df.filter(any_of([F.isnull(key), *predicates]))


class AffectedFiles:
    """The files of a table that contain a row selected by `filter_fn`.

    `rows` holds every row in those files, affected or not. For a single-file table, the filter is
    skipped and the file is always included.
    """

    def __init__(
        self, table: VersionedTable, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        base = table.version()
        self._table, self._base = table, base
        target_df = table.locate(base)
        if count_files(target_df) > 1:
            self._files = collect_file_names(filter_fn(target_df))
        else:
            self._files = table.names_of(target_df.inputFiles())
        self.rows = table.read(base, self._files)

    def replace_with(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Commit `df` in place of the affected files, or append it if there are none."""
        staged_version = self._table.stage_files(
            self._base, self._files, self._table.arrange(df)
        )
        self._table.publish(staged_version, notes)


def upsert(
    table: VersionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    removes: str | None = None,
    notes: CommitMetadata | None = None,
) -> None:
    """Upsert `source_df` (one row per key), replacing only rows that are older by `order_cols`.

    If `removes` names a boolean column, rows where it is true delete their key instead. Nothing is
    written if the upsert is a no-op. A table clustered by its keys stays clustered, and the merge
    reuses the clustering shuffle.
    """
    base = table.version()
    if removes:
        source_df = source_df.withColumn(_KEEP_ROW_COL, ~F.col(removes)).drop(removes)
    else:
        source_df = source_df.withColumn(_KEEP_ROW_COL, F.lit(True))
    with cached(source_df):
        files = _find_files_to_merge(table, base, source_df, keys, order_cols)
        if files is None:
            return
        union_df = (
            table.read(base, files)
            .withColumn(_KEEP_ROW_COL, F.lit(True))
            .unionByName(source_df)
        )
        merged_df = (
            last_per_key(table.arrange(union_df), keys, order_cols)
            .filter(_KEEP_ROW_COL)
            .drop(_KEEP_ROW_COL)
        )
        table.publish(table.stage_files(base, files, merged_df), notes)


def _find_files_to_merge(
    table: VersionedTable,
    base: Version,
    source_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> list[str] | None:
    """Return the files containing a source key, or `None` if the merge would be a no-op."""
    n_upserts = source_df.agg(F.count_if(_KEEP_ROW_COL)).first()[0]
    file_stats = {}
    target_df = table.locate(base)
    if count_files(target_df):
        source_keys_df = source_df.select(
            *keys, F.struct(*order_cols).alias("_offered"), _KEEP_ROW_COL
        )
        file_stats = aggregate_by_file(
            lookup_join(
                filter_by_key_ranges(target_df, source_df, keys[0]),
                source_keys_df,
                keys,
                "inner",
            ),
            n_staying=F.count_if(_KEEP_ROW_COL),
            outdated=F.bool_or(F.col("_offered") > F.struct(*order_cols)),
        )
    has_inserts = n_upserts > sum(stats.n_staying for stats in file_stats.values())
    return (
        list(file_stats)
        if has_inserts or any(stats.outdated for stats in file_stats.values())
        else None
    )


def merge_changes(
    table: VersionedTable, changes_df: DataFrame, keys: Sequence[str]
) -> None:
    """Apply inserts, updates and deletes to a replica table that has an `lsn` column.

    Rows loaded from a dump have a null `lsn`, which any change supersedes. Deletes leave no
    tombstone, so batches must be merged in order. Merging the same batch again is a no-op.
    """
    upsert(table, latest_versions(changes_df, keys), keys, ["lsn"], removes="deleted")


def delete_keys(table: VersionedTable, keys_df: DataFrame, keys: Sequence[str]) -> None:
    """Delete every row whose key is in `keys_df`, which must contain distinct keys."""
    base = table.version()
    with cached(keys_df):
        if not keys_df.count():
            return
        if files := collect_file_names(
            lookup_join(table.locate(base), keys_df, keys, "left_semi")
        ):
            remaining_df = lookup_join(
                table.read(base, files), keys_df, keys, "left_anti"
            )
            table.publish(table.stage_files(base, files, table.arrange(remaining_df)))


def add_to_totals(
    table: VersionedTable,
    increments_df: DataFrame,
    keys: Sequence[str],
    notes: CommitMetadata | None = None,
) -> None:
    """Add `increments_df` (one row per key) to the stored totals, summing each non-key column."""
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments_df.schema
        if field.name not in keys
    ]

    def filter_matching_rows(target_df: DataFrame) -> DataFrame:
        increments_df.count()
        return lookup_join(target_df, increments_df.select(*keys), keys, "left_semi")

    with cached(increments_df):
        affected = AffectedFiles(table, filter_matching_rows)
        affected.replace_with(
            affected.rows.unionByName(increments_df).groupBy(*keys).agg(*sum_exprs),
            notes,
        )
