"""Connected components using alternating large-star/small-star (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join that adaptive query execution can split, so large components
and high-degree nodes stay distributed across the cluster. Tasks also contract edges locally within
each partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.workers import map_batches
from rowtide.operators.joins import lookup_join
from rowtide.session import materialize

BATCHES_PER_CONTRACTION = 64


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the lowest id in its component.

    Root nodes have no row of their own. The result is materialized and is itself a valid edge list.
    """
    edges_df = pairs_df.toDF("node", "root")
    while True:
        # Sort for determinism, so that a retried task contracts the same blocks.
        sorted_df = edges_df.sortWithinPartitions("root", "node")
        contracted_df = map_batches(
            sorted_df, _contract_edges, "node bigint, root bigint"
        )
        edges_df = materialize(contracted_df.distinct(), "components")
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star_step(_large_star_step(edges_df))


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node to the minimum root of its current root, if there is one."""
    joined_df = lookup_join(
        edges_df,
        _min_root_per_node(edges_df).withColumnRenamed("node", "root"),
        ["root"],
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to its minimum root."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup_join(edges_df, _min_root_per_node(edges_df), ["node"])
    return joined_df.select(new_node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every id in the `node` column appears exactly once across both columns."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("n")
    )
    return degrees_df.filter("side = 0 AND n > 1").isEmpty()


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded block of edges into star graphs with the same connectivity."""
    for block in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(block).columns]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        left, right = indices.reshape(2, -1)
        parents = np.arange(len(ids))
        while (left != right).any():
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            left, right = parents[left], parents[right]
        is_child = ids[parents] != ids
        yield pa.record_batch({"node": ids[is_child], "root": ids[parents][is_child]})
