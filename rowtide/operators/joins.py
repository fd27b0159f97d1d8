"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.columns import all_of, all_not_null
from rowtide.operators.ordered import last_before, apply_sliced_window
from rowtide.session import materialize

BROADCAST_BYTES = 16 * 1024 * 1024
BROADCAST_VERSIONS_PER_KEY = 128

_KEY = "_join_key"
_EARLIEST = -(2**63)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows` to a lookup DataFrame with one row per key, using null-safe key equality.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and otherwise splits the
    skewed keys of `rows` across tasks. AQE only splits a join when both inputs come directly from
    a shuffle, which is not true of an aggregation on the join key. Joining on a struct of the key
    forces a separate shuffle on that side.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed_df = lookup_df.select(F.struct(*keys).alias(_KEY), *value_cols)
    keys_match = F.struct(*keys) == F.col(_KEY)
    return rows.join(
        keyed_df, keys_match if condition is None else keys_match & condition, how
    ).drop(_KEY)


class AsOfLookup:
    """A point-in-time lookup in which each version of a key is valid from its `since` time.

    Times must be integers, with at most one version per key and time. The size of `versions` is
    checked once, at construction. A small lookup is broadcast; a larger one is unioned with the
    input rows and scanned in order, which avoids a many-to-many join.
    """

    def __init__(
        self,
        versions: DataFrame,
        keys: Sequence[str],
        *,
        since: Column,
        values: Sequence[str],
    ) -> None:
        lookup_df = versions.select(
            *keys, since.alias("_since"), F.struct(*values).alias("_version")
        )
        self._keys = keys
        self._versions = lookup_df.filter(all_not_null([*keys, "_since"]))
        self._is_small = _can_broadcast(self._versions, keys)

    def attach(self, rows: DataFrame, at: Column) -> DataFrame:
        """Add the values valid as of each row's `at`, or nulls. Null keys and times never match."""
        join_fn = _broadcast_asof_join if self._is_small else _sorted_asof_join
        joined_df = join_fn(rows.withColumn("_at", at), self._versions, self._keys)
        return joined_df.select(*rows.columns, "_version.*")


def _can_broadcast(versions: DataFrame, keys: Sequence[str]) -> bool:
    row_bytes = F.octet_length(F.to_json(F.struct(*versions.columns)))
    key_stats_df = versions.groupBy(*keys).agg(
        F.sum(row_bytes).alias("bytes"), F.count("*").alias("n")
    )
    total_bytes, max_versions = key_stats_df.agg(F.sum("bytes"), F.max("n")).first()
    return (total_bytes or 0) <= BROADCAST_BYTES and (
        max_versions or 0
    ) <= BROADCAST_VERSIONS_PER_KEY


def _broadcast_asof_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    valid_to = (
        F.lead("_since")
        .over(Window.partitionBy(*keys).orderBy("_since"))
        .alias("_until")
    )
    intervals_df = versions.select(
        F.struct(*keys).alias(_KEY), "_since", valid_to, "_version"
    )
    at = F.col("_at")
    in_interval = (at >= F.col("_since")) & (
        F.isnull("_until") | (at < F.col("_until"))
    )
    keys_match = all_of(F.col(name) == F.col(_KEY)[name] for name in keys)
    return rows.join(F.broadcast(intervals_df), keys_match & in_interval, "left")


def _sorted_asof_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Break ties on time: rows with a null time sort first, then versions, then all other rows.
    left_df = rows.withColumns(
        {
            "_at": F.coalesce("_at", F.lit(_EARLIEST)),
            "_side": F.nvl2("_at", F.lit(1), F.lit(-1)),
        }
    )
    right_df = versions.withColumnRenamed("_since", "_at").withColumn("_side", F.lit(0))
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    # A unique ID lets rows with the same key and time span slices. Materialize to keep it stable.
    union_df = materialize(
        union_df.withColumn("_serial", F.monotonically_increasing_id()), "as-of"
    )
    order_cols = ["_at", "_side", "_serial"]
    filled_df = apply_sliced_window(
        union_df, keys, order_cols, _found=last_before(F.col("_version"))
    )
    return filled_df.filter(F.col("_side") != 0).withColumn("_version", F.col("_found"))
