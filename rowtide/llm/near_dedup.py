"""Near-duplicate detection: sketches, LSH banding, exact verification and connected components.

Documents whose sketches match in a band share a bucket. Bucket sizes are never capped, and
buckets are resolved without enumerating all pairs:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each bucket member is compared with the member with the smallest id. This connects
   near-duplicate clusters of any size with a linear number of comparisons.
3. If a bucket still spans multiple components (e.g. its members only share a passage), its members
   are rebucketed exactly, by their rarest shingles (prefix and position filtering; Xiao et al.,
   WWW 2008). This also bounds each pair's overlap, which prunes most pairs.
4. The remaining members are compared with a few pivots per iteration, across components only,
   until none are left.

As a result, two similar documents that share any bucket always end up in the same component.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.components import connected_components
from rowtide.llm.identity import prepare_texts, deduplicate_by_id
from rowtide.llm.sieve import BloomFilteredKeySet
from rowtide.llm.sketch import (
    compute_band_keys,
    compute_fast_sketches,
    shingle_hashes,
    shingle_numbers,
)
from rowtide.llm.workers import map_slices
from rowtide.operators.joins import lookup_join
from rowtide.session import materialize

FIRST_PIVOTS = 16
PIVOT_GROWTH = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and LSH banding parameters for near-duplicate detection."""

    percent: int = 75
    shingle_words: int = 5
    n_bands: int = 40
    band_bins: int = 4

    @property
    def miss_probability(self) -> float:
        """Approximate LSH false negative rate at the threshold; lower for more similar pairs."""
        return (1 - (self.percent / 100) ** self.band_bins) ** self.n_bands

    def is_met(self, overlap, size, other_size):
        """Check the Jaccard threshold given set overlap and sizes, as numbers or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) into connected components of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`
    (whether the document has that id). A text that is null or has no words never matches. Rows
    with a null id are dropped; for duplicate ids, the row with the maximum text is used.
    """
    texts = prepare_texts(docs)
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    duplicates = materialize(_find_identical_shingle_sets(non_empty), "equal-sets")
    members = _get_bucket_members(
        BloomFilteredKeySet(duplicates.select("doc_id")).remove_from(
            non_empty, "doc_id"
        )
    )
    star_edges = _confirm(members.select("doc_id", "first_id"), texts, similarity)
    large_buckets = members.filter(F.col("n_members") > 2).withColumn(
        "reach", F.col("n_shingles")
    )
    components = _merge_linked_components(
        large_buckets, connected_components(star_edges), texts, similarity
    )

    doc_nodes = sketches.select("doc_id", "n_shingles").join(
        duplicates, "doc_id", "left"
    )
    doc_nodes = doc_nodes.withColumn("node", F.coalesce("first_id", "doc_id"))
    component = F.coalesce("root", "node")
    return doc_nodes.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` kept by `find_near_duplicates`, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    return BloomFilteredKeySet(materialize(duplicate_ids, "near-copies")).remove_from(
        deduplicate_by_id(docs), "doc_id"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = shingle_hashes(batch["text"], similarity.shingle_words)
        sketches = compute_fast_sketches(
            shingle_sets, similarity.n_bands * similarity.band_bins
        )
        digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets]
        buckets = list(compute_band_keys(sketches, similarity.n_bands))
        return [batch["doc_id"], list(map(len, shingle_sets)), digests, buckets]

    schema = (
        "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>"
    )
    return map_slices(texts, sketch_batch, schema)


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return `key` values shared by multiple documents, with their smallest id and count."""
    agg_exprs = F.min("doc_id").alias("first_id"), F.count("*").alias("n_members")
    return rows.groupBy(key).agg(*agg_exprs).filter(F.col("n_members") > 1)


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    matched = lookup_join(
        sketches, _find_duplicate_keys(sketches, "set_digest"), ["set_digest"], "inner"
    )
    return matched.filter(F.col("doc_id") != F.col("first_id")).select(
        "doc_id", "first_id"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per bucket member, excluding the smallest id in each bucket."""
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = materialize(_find_duplicate_keys(entries, "bucket"), "buckets")
    members = (
        BloomFilteredKeySet(buckets.select("bucket"))
        .narrow(entries, "bucket")
        .join(buckets, "bucket")
    )
    return materialize(
        members.filter(F.col("doc_id") != F.col("first_id")), "bucket-members"
    )


def _confirm(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter candidate id pairs by exact Jaccard similarity. The second id may be a hot key."""
    pairs = materialize(candidates.toDF("doc_id", "other_id").distinct(), "candidates")
    ids = pairs.select(F.explode(F.array("doc_id", "other_id")))
    candidate_texts = BloomFilteredKeySet(ids).narrow(texts, "doc_id")
    text_pairs = pairs.join(candidate_texts, "doc_id").join(
        candidate_texts.toDF("other_id", "other_text"), "other_id"
    )

    def verify_batch(batch: pa.RecordBatch) -> list:
        encoded = pa.concat_arrays(
            [batch["text"], batch["other_text"]]
        ).dictionary_encode()
        shingle_sets = shingle_numbers(encoded.dictionary, similarity.shingle_words)
        set_pairs = (
            (shingle_sets[a], shingle_sets[b])
            for a, b in encoded.indices.to_numpy().reshape(2, -1).T
        )
        is_similar = [
            similarity.is_met(
                len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
            )
            for a, b in set_pairs
        ]
        return batch.select(["doc_id", "other_id"]).filter(is_similar).columns

    # Materialize the edges: contracting them in the same task would need a second Python worker,
    # and executors keep their workers, with all their memory, for the rest of the application.
    return materialize(
        map_slices(text_pairs, verify_batch, "doc_id bigint, other_id bigint"), "links"
    )


def _merge_linked_components(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge `components` connected by any remaining near-duplicate pair within a bucket."""
    unresolved = (
        _find_cross_component_buckets(members, components)
        .select("doc_id", "component")
        .distinct()
    )
    unresolved = materialize(unresolved, "undecided")
    if unresolved.isEmpty():
        return components
    members = materialize(
        _build_prefix_filter_buckets(unresolved, texts, similarity), "rare-shingles"
    )
    max_overlap = F.col("reach")
    size = F.col("n_shingles")
    n_outside = F.col("n_outside")
    n_pivots = FIRST_PIVOTS
    while not members.isEmpty():
        members = _find_cross_component_buckets(
            members.select("bucket", "doc_id", size, max_overlap), components
        )
        can_match = similarity.is_met(
            max_overlap, size, F.greatest(max_overlap, "least_size")
        )
        # Large buckets start with `centre` as their only pivot, which finds most of the matches.
        sample_value = F.pmod(F.xxhash64("doc_id", F.lit(n_pivots)), 2**32) / 2**32
        is_sampled = (n_outside <= n_pivots) | (
            sample_value * n_outside < n_pivots - FIRST_PIVOTS
        )
        is_outside_main = F.col("component") != F.col("main_component")
        is_pivot = (is_outside_main & is_sampled) | (F.col("doc_id") == F.col("centre"))
        members = materialize(
            members.filter(can_match).withColumn("is_pivot", is_pivot), "divided"
        )
        edges = _confirm(_find_pivot_pairs(members, similarity), texts, similarity)
        components = connected_components(components.union(edges))
        members = members.filter(~F.col("is_pivot") & (n_outside > n_pivots))
        n_pivots *= PIVOT_GROWTH
    return components


def _find_cross_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components, with per-bucket statistics.

    A bucket's `centre` is the member with the highest ratio of `reach` to shingle count.
    """
    labelled = members.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select(*members.columns, F.coalesce("root", "doc_id").alias("component"))
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("n"),
        F.min("n_shingles").alias("least_size"),
        F.max(F.struct(F.col("reach") / F.col("n_shingles"), "doc_id")).alias(
            "central"
        ),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("main_component"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.min("least_size").alias("least_size"),
        F.max("central")["doc_id"].alias("centre"),
    )
    return lookup_join(
        labelled, bucket_stats.filter(F.col("n_outside") > 0), ["bucket"], "inner"
    )


def _build_prefix_filter_buckets(
    ids: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a `bucket` of candidate documents for each shingle shared across components.

    Shingles are ordered by ascending frequency. Two documents can only overlap in their first
    common shingle and those after it; that count is each document's `reach` (overlap upper bound)
    in the bucket. Shingles that occur in exactly the same documents, such as those from a shared
    passage, form a single bucket.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingle_sets = shingle_hashes(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
        doc_cols = batch.select(["doc_id", "component"]).take(doc_indices).columns
        return [
            *doc_cols,
            sizes[doc_indices],
            np.concatenate(shingle_sets).view(np.int64),
        ]

    candidate_texts = (
        BloomFilteredKeySet(ids.select("doc_id"))
        .narrow(texts, "doc_id")
        .join(ids, "doc_id")
    )
    schema = "doc_id bigint, component bigint, n_shingles bigint, shingle bigint"
    shingles = materialize(
        map_slices(candidate_texts, explode_shingles, schema), "shingles"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
        (F.min("component") < F.max("component")).alias("spans"),
    )
    shared_shingles = lookup_join(
        shingles, shingle_stats.filter("spans"), ["shingle"], "inner"
    )
    shingle_counts = shared_shingles.groupBy(
        "doc_id", "n_shingles", "frequency", "bucket"
    ).count()
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("frequency"), "bucket")
    members = shingle_counts.withColumn("reach", F.sum("count").over(suffix_window))
    return members.filter(
        similarity.is_met(F.col("reach"), F.col("n_shingles"), F.col("reach"))
    )


def _find_pivot_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair members with their bucket's pivots from other components, pruning by overlap bound."""
    pivot_struct = F.struct("doc_id", "component", "n_shingles", "reach").alias("pivot")
    max_overlap = F.least("reach", "pivot.reach")
    return (
        members.join(
            members.filter("is_pivot").select("bucket", pivot_struct), "bucket"
        )
        .filter(F.col("component") != F.col("pivot.component"))
        .filter(~F.col("is_pivot") | (F.col("doc_id") > F.col("pivot.doc_id")))
        .filter(
            similarity.is_met(
                max_overlap, F.col("n_shingles"), F.col("pivot.n_shingles")
            )
        )
        .select("doc_id", "pivot.doc_id")
    )
