"""Unbounded streaming state, range-partitioned so that a batch reads only the buckets it needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.ordered import bisect_right_column
from rowtide.sinks.versioned import CommitMetadata, VersionedTable

ROWS_PER_BUCKET = 5_000_000

_BUCKET = "bucket"
_LEAST, _GREATEST = -(2**63), 2**63 - 1


class RangePartitionedTable(VersionedTable):
    """An append-only table, range-partitioned on a mostly increasing integer column.

    The last bucket is open-ended and is closed at its maximum value once it is full. This keeps
    bucket row counts similar regardless of how dense or sparse the values are.
    """

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        super().__init__(spark, path, partition_by=_BUCKET)
        self._value = F.col(column).cast("bigint")

    def highest(self) -> int | None:
        """Return the maximum stored value of the range column."""
        return self.version().notes.get("highest")

    def growth(self) -> Column:
        """Return an aggregate over new rows: (updated maximum, rows added to the last bucket)."""
        max_value = F.greatest(F.max(self._value), F.lit(self.highest()))
        return F.struct(max_value, F.count_if(self._value >= self._starts()[-1]))

    def add(
        self, rows: DataFrame, notes: CommitMetadata, bucket_stats: Row | None = None
    ) -> None:
        """Append rows to their buckets. Supplying `bucket_stats` from `growth()` saves a pass."""
        metadata = self.version().notes
        bucket_starts = self._starts()
        max_value, n_added = bucket_stats or rows.agg(self.growth()).first()[0]
        state = {
            "highest": max_value,
            "open_rows": metadata.get("open_rows", 0) + n_added,
        }
        if state["open_rows"] >= ROWS_PER_BUCKET and max_value < _GREATEST:
            state |= {"bucket_starts": [*bucket_starts, max_value + 1], "open_rows": 0}
        self.append(
            rows.withColumn(_BUCKET, self._bucket(bucket_starts)), {**notes, **state}
        )

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the stored rows within the buckets and value range of `lookup_keys`.

        Other partitions are pruned without listing their files.
        """
        by_bucket = lookup_keys.groupBy(self._bucket(self._starts()))
        bucket_ranges = by_bucket.agg(F.min(self._value), F.max(self._value)).collect()
        buckets, min_values, max_values = list(zip(*bucket_ranges, strict=True)) or (
            (),
            (0,),
            (0,),
        )
        stored = self.read_partitions(set(map(str, buckets))).drop(_BUCKET)
        return stored.filter(self._value.between(min(min_values), max(max_values)))

    def _starts(self) -> list[int]:
        return self.version().notes.get("bucket_starts", [_LEAST])

    def _bucket(self, bucket_starts: list[int]) -> Column:
        when_open_bucket = F.when(self._value >= bucket_starts[-1], len(bucket_starts))
        return when_open_bucket.otherwise(
            bisect_right_column(bucket_starts, "bigint", self._value)
        )
