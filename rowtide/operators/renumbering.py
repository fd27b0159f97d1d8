"""Lineage tracing for primary-key changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.changes import INSERT, has_op
from rowtide.operators.columns import union_all
from rowtide.operators.joins import AsOfLookup, lookup_join
from rowtide.session import materialize


def trace_key_changes(changes: DataFrame, key_col: str) -> DataFrame:
    """Resolve each key change to the row's `original_id` and the number of `hops` from it.

    A key change is an insert with the old key in `prior_id`. Its predecessor is the latest earlier
    key change that produced that old key. `lsn` strictly decreases at each step, so chains
    terminate even when a row reuses an earlier key.

    Uses pointer jumping: each iteration extends every unresolved chain by the path its link has
    already traced. The distance covered doubles, so a chain of a million hops takes twenty
    iterations. Resolved rows are not rewritten.
    """
    key_changes = changes.filter(has_op(INSERT) & F.isnotnull("prior_id"))
    key_changes = materialize(
        key_changes.select(key_col, "lsn", "prior_id").distinct(), "key-changes"
    )
    candidates = key_changes.select(
        F.col(key_col).alias("prior_id"), F.col("lsn").alias("link_lsn")
    )
    predecessors = AsOfLookup(
        candidates, ["prior_id"], since=F.col("link_lsn"), values=["link_lsn"]
    )
    linked = predecessors.attach(key_changes, at=F.try_subtract("lsn", F.lit(1)))
    # While `link_lsn` is non-null, (`original_id`, `link_lsn`) points to the next change to follow.
    chains = linked.withColumns({"original_id": F.col("prior_id"), "hops": F.lit(1)})
    resolved = []
    while True:
        chains = materialize(chains, "key-changes")
        resolved.append(chains.filter(F.isnull("link_lsn")))
        unresolved = chains.filter(F.isnotnull("link_lsn"))
        if unresolved.isEmpty():
            return union_all(resolved).drop("link_lsn")
        chains = _follow_links(unresolved, union_all([*resolved, unresolved]), key_col)


def _follow_links(
    unresolved: DataFrame, all_chains: DataFrame, key_col: str
) -> DataFrame:
    targets = all_chains.select(
        F.col(key_col).alias("original_id"),
        F.col("lsn").alias("link_lsn"),
        F.struct("link_lsn", "original_id", "hops").alias("further"),
    )
    return lookup_join(
        unresolved, targets, ["original_id", "link_lsn"], "inner"
    ).select(
        key_col,
        "lsn",
        "prior_id",
        "further.link_lsn",
        "further.original_id",
        (F.col("hops") + F.col("further.hops")).alias("hops"),
    )
