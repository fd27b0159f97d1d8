"""Write-once outputs. Writing to an existing directory fails instead of overwriting it."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import TIMESTAMP_ENCODING, setting
from rowtide.sinks.files import Folder

# File creation dominates the cost of a partitioned write, so use many tasks even for small inputs.
_MIN_PARTITION_SIZE = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")

# Row groups are not splittable. At Parquet's default size, one would span an entire compacted file.
_ROW_GROUP_BYTES = ("parquet.block.size", 8 * 1024 * 1024)


def rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance before a partitioned write to avoid small files and split skewed partitions."""
    return df.hint("rebalance", column)


def save(
    df: DataFrame, path: str, partition_by: str | None, file_format: str = "parquet"
) -> None:
    """Write to a new directory, using small row groups so large files can be read in parallel."""
    with ExitStack() as stack:
        stack.enter_context(setting(df.sparkSession, *TIMESTAMP_ENCODING))
        if partition_by:
            stack.enter_context(setting(df.sparkSession, *_MIN_PARTITION_SIZE))
        df.write.option(*_ROW_GROUP_BYTES).save(
            path, file_format, partitionBy=partition_by
        )


def write_folder(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    save(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_lines(lines_df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Write the `line` column as partitioned UTF-8 text files and read them back."""
    spark = lines_df.sparkSession
    text_df = lines_df.select(F.col("line").alias("value"), partition_by)
    save(rebalance_for_write(text_df, partition_by), path, partition_by, "text")
    if not Folder(spark, path).last_match(f"{partition_by}=*"):
        # Without a partition directory, the text reader cannot resolve the partition column.
        return lines_df.select(partition_by, "line").filter(F.lit(False))
    written_df = spark.read.schema(text_df.schema).text(path, lineSep="\n")
    return written_df.select(partition_by, F.col("value").alias("line"))
