"""Partition checksums for comparing tables without transferring their rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowtide.functions.wire import to_wire_text

NEW = "new"
MISSING = "missing"
CHANGED = "changed"
UNCHANGED = "unchanged"


def row_hash(fields: Iterable[StructField]) -> Column:
    """Return the first 60 bits of a row's MD5, using an encoding any database can reproduce.

    Each value is encoded as `<length>:<text>`, or `N` if null. The length prefix keeps the
    boundaries between adjacent values unambiguous.
    """

    def encode_field(field: StructField) -> Column:
        text = to_wire_text(F.col(field.name), field.dataType)
        return F.coalesce(
            F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N")
        )

    digest = F.md5(F.concat(*map(encode_field, fields)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def compute_partition_checksums(df: DataFrame, partition_col: str) -> DataFrame:
    """Compute `n_rows` and a `checksum` of all other columns for each value of `partition_col`.

    The checksum is an exact sum of row hashes, so it is order-independent, accounts for duplicate
    rows and supports partial aggregation before the shuffle.
    """
    hash_value = row_hash(field for field in df.schema if field.name != partition_col)
    return df.groupBy(partition_col).agg(
        F.count("*").alias("n_rows"),
        F.sum(hash_value.cast("decimal(38,0)")).alias("checksum"),
    )


def compare_checksums(
    old_df: DataFrame, new_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return the `state` and the old and new row counts of every partition in either input."""
    summary = F.struct("n_rows", "checksum")
    combined_df = old_df.select(partition_col, summary.alias("old")).unionByName(
        new_df.select(partition_col, summary.alias("new")), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(partition_col).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    state = (
        F.when(F.isnull("old"), NEW)
        .when(F.isnull("new"), MISSING)
        .when(F.col("old") == F.col("new"), UNCHANGED)
        .otherwise(CHANGED)
    )
    return paired_df.select(
        partition_col,
        state.alias("state"),
        F.zeroifnull("old.n_rows").alias("old_rows"),
        F.zeroifnull("new.n_rows").alias("new_rows"),
    )
