"""Exact deduplication against a perfect-hash index of previously seen texts.

Two texts are duplicates if they are identical after removing ASCII whitespace. The canonical
document (the winner) is the one with the longest original text, with ties broken by smallest id.
The index is sharded by digest; each shard is a minimal perfect hash whose slots store the full
digest and the canonical id. A digest match alone never removes a document: its content is first
compared byte for byte with the canonical document's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.identity import prepare_texts, deduplicate_by_id
from rowtide.llm.perfect_hash import PerfectHash
from rowtide.llm.sieve import BloomFilteredKeySet
from rowtide.llm.texts import sanitize_text
from rowtide.llm.workers import map_slices, prepare_workers
from rowtide.operators.joins import lookup_join
from rowtide.session import materialize, get_shuffle_partitions, work_folder

KEYS_PER_SHARD = 250_000

_SHARD_SCHEMA = "shard bigint, level_sizes array<bigint>, bits binary, digests binary, winners binary"
_PROBE_SCHEMA = "digest binary, n_alike bigint, winner_id bigint"


def remove_whitespace(text: Column | str) -> Column:
    """Remove ASCII whitespace to normalize a text for comparison."""
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]+", "")


@dataclass(frozen=True)
class HashedDocuments:
    """Documents (`doc_id`, `text`) with a materialized table of `n_chars` and 32-byte `digest`."""

    texts: DataFrame
    digests: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> HashedDocuments:
        """Compute and materialize the SHA-256 digest of each normalized text."""
        texts = prepare_texts(docs)
        digest = F.unhex(F.sha2(remove_whitespace("text"), 256)).alias("digest")
        digests = texts.select("doc_id", F.length("text").alias("n_chars"), digest)
        return cls(texts, materialize(digests, "digests"))


class DigestIndex:
    """A persistent index of the distinct texts in a corpus, reusable across batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shards = spark.read.parquet(path)
        metadata = self._shards.select("n_shards").first()
        self._n_shards = metadata.n_shards if metadata else 1

    @classmethod
    def build(cls, history: HashedDocuments, path: str) -> DigestIndex:
        """Index `history` in a new directory, with up to about `KEYS_PER_SHARD` keys per shard."""
        winners = history.digests.groupBy("digest").agg(
            _canonical_doc_id().alias("winner_id")
        )
        return cls._store(winners, _compute_shard_count(history.digests), path)

    def extended(self, dedup_result: DataFrame, path: str) -> DigestIndex:
        """Return a new index that also includes the batch documents kept by `deduplicate`.

        A perfect hash does not support inserts, so it is rebuilt from its own slots without
        reading any text. A kept document replaces a canonical document that no longer exists.
        The current index remains valid.
        """
        slot_data = self._shards.select("digests", "winners")
        old = map_slices(
            slot_data, _decode_shard_slots, "digest binary, winner_id bigint"
        )
        new = dedup_result.filter("kept").select(F.unhex("text_sha256"), "doc_id")
        combined = old.withColumn("is_old", F.lit(True)).union(
            new.withColumn("is_old", F.lit(False))
        )
        latest_id = F.min_by("winner_id", F.struct("is_old", "winner_id")).alias(
            "winner_id"
        )
        winners = materialize(combined.groupBy("digest").agg(latest_id), "winners")
        return self._store(winners, _compute_shard_count(winners), path)

    def deduplicate(self, batch: HashedDocuments, history: DataFrame) -> DataFrame:
        """Map each document in `batch` to its canonical document.

        `history` holds the `doc_id` and `text` of the indexed documents and may contain duplicate
        ids. An indexed text maps to its existing canonical document. New texts, and those whose
        canonical document is missing or has no row with matching content, are deduplicated within
        the batch. Returns `doc_id`, `keep_id`, `group_size` (the number of batch documents with
        that `keep_id`), `kept` and `text_sha256`.
        """
        lookups = materialize(self._locate(batch.digests), "located")
        regrouped = self._group_nonmembers(lookups, batch.texts, history)
        keep_id = F.coalesce("keep_id", "winner_id", "doc_id").alias("keep_id")
        resolved = lookups.join(regrouped, "doc_id", "left").select(
            "doc_id", keep_id, "digest"
        )
        group_sizes = resolved.groupBy("keep_id").agg(F.count("*").alias("group_size"))
        return lookup_join(resolved, group_sizes, ["keep_id"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    @classmethod
    def _store(cls, winners: DataFrame, n_shards: int, path: str) -> DigestIndex:
        prepare_workers(winners.sparkSession)
        by_shard = winners.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
        shards = by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)
        # Each shard is a multi-megabyte row, so limit rows per file to keep read batches small.
        writer = shards.withColumn("n_shards", F.lit(n_shards)).write.option(
            "maxRecordsPerFile", 8
        )
        writer.parquet(path)
        return cls(winners.sparkSession, path)

    def _locate(self, digests: DataFrame) -> DataFrame:
        """Add `winner_id` (null if not indexed) and `n_alike` (the row count for the digest).

        Each distinct digest is looked up once. If the batch is larger than the index, the shards
        are replicated and the lookups salted, so no task handles more than a shard's worth.
        """
        prepare_workers(digests.sparkSession)
        n_replicas = math.ceil(_compute_shard_count(digests) / self._n_shards)
        digest_counts = digests.groupBy("digest").agg(F.count("*").alias("n_alike"))
        salt = F.pmod(F.hash("digest"), n_replicas)
        probes = digest_counts.withColumns(
            {"shard": _shard_id(self._n_shards), "copy": salt}
        )
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        shards = self._shards.withColumn("copy", replica_ids)
        cogrouped = probes.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )
        return digests.join(
            cogrouped.applyInArrow(_probe_shard, _PROBE_SCHEMA), "digest"
        )

    @staticmethod
    def _group_nonmembers(
        lookups: DataFrame, texts: DataFrame, history: DataFrame
    ) -> DataFrame:
        """Assign `keep_id` to candidate duplicates whose content matches no indexed winner."""
        is_candidate = F.coalesce(
            F.col("winner_id") != F.col("doc_id"), F.col("n_alike") > 1
        )
        candidates = lookups.filter(is_candidate).select(
            "doc_id", "n_chars", "winner_id"
        )
        required_ids = BloomFilteredKeySet(
            candidates.select(F.explode(F.array("doc_id", "winner_id")))
        )

        def select_content(docs: DataFrame, *col_names: str) -> DataFrame:
            content = remove_whitespace(sanitize_text("text"))
            return (
                required_ids.narrow(docs, "doc_id")
                .select("doc_id", content)
                .toDF(*col_names)
            )

        joined = candidates.join(select_content(texts, "doc_id", "content"), "doc_id")
        join_keys = ["winner_id", "content"]
        unmatched = joined.join(
            select_content(history, *join_keys), join_keys, "left_anti"
        )
        unmatched = materialize(
            unmatched.select("doc_id", "n_chars", "content"), "nonmembers"
        )
        winners = unmatched.groupBy("content").agg(_canonical_doc_id().alias("keep_id"))
        regrouped = lookup_join(unmatched, winners, ["content"]).select(
            "doc_id", "keep_id"
        )
        return materialize(regrouped, "regrouped")


def find_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Index documents (`doc_id`, `text`) and deduplicate them against that index.

    Returns the same columns as `DigestIndex.deduplicate`. Null, empty and blank texts are treated
    as equal. Rows with a null id are dropped; for duplicate ids, the row with the maximum text is
    used. Pass `index_path` to persist the index for later batches.
    """
    corpus = HashedDocuments.of(docs)
    index = DigestIndex.build(
        corpus, index_path or work_folder(docs.sparkSession, "digest-index")
    )
    return index.deduplicate(corpus, corpus.texts)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` kept by `find_exact_duplicates`, preserving all columns."""
    duplicate_ids = find_exact_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return BloomFilteredKeySet(materialize(duplicate_ids, "copies")).remove_from(
        deduplicate_by_id(docs), "doc_id"
    )


def _canonical_doc_id() -> Column:
    return F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id"))


def _compute_shard_count(digests: DataFrame) -> int:
    return max(
        get_shuffle_partitions(digests.sparkSession),
        math.ceil(digests.count() / KEYS_PER_SHARD),
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), n_shards)


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _build_shard(winners: pa.Table) -> pa.Table:
    keys = _digests_to_keys(b"".join(winners["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    shard = {
        "shard": winners["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "digests": keys[slot_order].tobytes(),
        "winners": winners["winner_id"].to_numpy().astype("<i8")[slot_order].tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _decode_shard_slots(shards: pa.RecordBatch) -> list:
    digests, winners = (b"".join(column.to_pylist()) for column in shards.columns)
    return [list(map(bytes, _digests_to_keys(digests))), np.frombuffer(winners, "<i8")]


def _probe_shard(probes: pa.Table, shards: pa.Table) -> pa.Table:
    winners = pa.nulls(len(probes), pa.int64())
    if len(shards) and len(probes):
        (shard,) = shards.to_pylist()
        keys = _digests_to_keys(b"".join(probes["digest"].to_pylist()))
        slots = PerfectHash(shard["level_sizes"], shard["bits"]).slots(keys)
        is_miss = (_digests_to_keys(shard["digests"])[slots] != keys).any(axis=1)
        winners = pa.array(np.frombuffer(shard["winners"], "<i8")[slots], mask=is_miss)
    return probes.select(["digest", "n_alike"]).append_column("winner_id", winners)
