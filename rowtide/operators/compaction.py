"""Compaction of the small files produced by frequent writes."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.columns import union_all
from rowtide.session import setting
from rowtide.sinks.versioned import FILE_COL, Version, VersionedTable

TARGET_BYTES = 128 * 1024 * 1024
FILES_PER_PASS = 256


def _flag_small_files(
    table: VersionedTable, version: Version, target_bytes: int
) -> DataFrame:
    """List the table's files with their `partition` directory and a `compact` flag.

    A file is flagged if it is under half the target size and its partition has another such file.
    """
    partition = (
        F.split_part(FILE_COL, F.lit("/"), F.lit(2))
        if table.partition_by
        else F.lit("")
    )
    is_small = F.col("bytes") * 2 < target_bytes
    has_multiple_small_files = (
        F.count_if(is_small).over(Window.partitionBy("partition")) > 1
    )
    files_df = table.files(version).withColumn("partition", partition)
    return files_df.withColumn("compact", is_small & has_multiple_small_files)


def _plan_compaction_groups(
    table: VersionedTable, version: Version, target_bytes: int
) -> list[list[str]]:
    """Plan the next pass: split each partition's small files by age into similar-sized groups."""
    window = Window.partitionBy("partition")
    total_bytes = F.sum("bytes").over(window)
    midpoint_offset = F.sum("bytes").over(window.orderBy(FILE_COL)) - F.col("bytes") / 2
    group_id = F.floor(
        F.try_divide(midpoint_offset, total_bytes) * F.ceil(total_bytes / target_bytes)
    )
    small_files_df = (
        _flag_small_files(table, version, target_bytes)
        .filter("compact")
        .withColumn("group", group_id)
    )
    groups_df = small_files_df.groupBy("partition", "group").agg(
        F.collect_list(FILE_COL).alias("files")
    )
    batch = (
        groups_df.filter(F.size("files") > 1)
        .orderBy("partition", "group")
        .take(FILES_PER_PASS)
    )
    return [list(map(unquote, group.files)) for group in batch]


def describe_file_layout(
    table: VersionedTable, target_bytes: int = TARGET_BYTES, **extra_aggs: Column
) -> DataFrame:
    """Return one row per data file with its row count, size and `compact` flag.

    `extra_aggs` are additional aggregates over each file's rows.
    """
    version = table.version()
    files_df = _flag_small_files(table, version, target_bytes)
    aggregates = [expr.alias(name) for name, expr in extra_aggs.items()]
    stats_df = (
        table.locate(version)
        .groupBy(FILE_COL)
        .agg(F.count("*").alias("n_rows"), *aggregates)
    )
    return files_df.join(stats_df, FILE_COL, "left").select(
        F.substring_index(FILE_COL, "/", -1).alias("file_name"),
        F.col("bytes").alias("file_bytes"),
        F.zeroifnull("n_rows").alias("n_rows"),
        *extra_aggs,
        "compact",
    )


def compact(table: VersionedTable, target_bytes: int = TARGET_BYTES) -> int:
    """Compact small files to roughly the target size and return the number of files replaced.

    Each output file is written by one task from consecutively written input files. This avoids a
    shuffle and keeps ID and timestamp ranges narrow enough for data skipping. Large files are not
    read. Passes repeat until no merge would reduce the file count, then are published together.
    """

    def merge_files(files: list[str]) -> DataFrame:
        df = table.read(staged_version, files).coalesce(1)
        return df.sortWithinPartitions(*table.layout) if table.cluster_by else df

    staged_version, n_replaced = table.version(), 0
    # Spark would otherwise run a union of single-partition DataFrames as one task.
    with setting(table.spark, "spark.sql.unionOutputPartitioning", "false"):
        while groups := _plan_compaction_groups(table, staged_version, target_bytes):
            replaced_files = [name for files in groups for name in files]
            staged_version = table.stage_files(
                staged_version, replaced_files, union_all(map(merge_files, groups))
            )
            n_replaced += len(replaced_files)
    if n_replaced:
        table.publish(staged_version)
    return n_replaced
