"""Tests for perfect hashing and exact deduplication within a corpus and against its history."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import exact_dedup, queries
from rowtide.llm.exact_dedup import HashedDocuments, DigestIndex, find_exact_duplicates
from rowtide.llm.perfect_hash import PerfectHash
from rowtide.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 50_000])
def test_hash_is_perfect_minimal_and_compact(n_keys):
    keys = (
        np.random.default_rng(0).integers(0, 2**63, (2 * n_keys, 4)).astype(np.uint64)
    )
    perfect_hash = PerfectHash.build(keys[:n_keys])
    assert sorted(perfect_hash.slots(keys[:n_keys])) == list(range(n_keys))
    assert perfect_hash.slots(keys[n_keys:]).max() < n_keys
    assert 8 * len(perfect_hash.bits) < 3.5 * n_keys + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_handles_edge_case_rows_ties_and_large_group(spark):
    extra_texts = {20: "a b", 21: "a  b", 22: "a\t\nb", 23: "a b"} | dict.fromkeys(
        range(100, 900), "x"
    )
    actual = find_exact_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *extra_texts.items()])
    )
    unique_id_docs = documents(spark, EDGE_CASE_TEXTS | extra_texts)
    assert collect_sorted_rows(actual) == fetch_sql_rows(
        EXACT_DUPLICATE_GROUPS, documents=unique_id_docs
    )


def test_exact_duplicate_groups_match_reference_sql(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = fetch_sql_rows(EXACT_DUPLICATE_GROUPS, documents=docs)
    assert (
        collect_sorted_rows(queries.exact_duplicate_groups(spark, sample_dir))
        == expected
    )


def test_large_batch_is_deduplicated_against_history_and_itself(
    spark, tmp_path, monkeypatch
):
    history = documents(spark, {1: "old text", 2: "withdrawn text"})
    DigestIndex.build(HashedDocuments.of(history), str(tmp_path / "index"))
    new_texts = {
        10: "old   text",
        11: "new text",
        12: "new  text",
        13: "withdrawn text",
    }
    batch = HashedDocuments.of(
        documents(spark, new_texts | {n: f"text {n}" for n in range(100, 300)})
    )
    monkeypatch.setattr(exact_dedup, "KEYS_PER_SHARD", 10)
    index = DigestIndex(spark, str(tmp_path / "index"))
    result = index.deduplicate(batch, history.filter("doc_id = 1"))
    keep_ids = dict(collect_sorted_rows(result, "doc_id", "keep_id"))
    assert keep_ids == {10: 1, 11: 12, 12: 12, 13: 13} | {n: n for n in range(100, 300)}


def test_digest_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    hashed_docs = HashedDocuments.of(
        documents(spark, {1: "first one", 2: "firstone", 3: "b", 4: "b "})
    )
    colliding_digests = hashed_docs.digests.withColumn("digest", F.lit(bytes(32)))
    corpus = HashedDocuments(hashed_docs.texts, colliding_digests)
    actual = DigestIndex.build(corpus, str(tmp_path / "index")).deduplicate(
        corpus, corpus.texts
    )
    expected = [(1, 1, 2), (2, 1, 2), (3, 4, 2), (4, 4, 2)]
    assert collect_sorted_rows(actual, "doc_id", "keep_id", "group_size") == expected


def test_duplicate_history_ids_yield_one_row_per_document(spark, tmp_path):
    history = documents(
        spark, [(1, "a draft"), (1, None), (1, "the text"), (1, "the text")]
    )
    index = DigestIndex.build(HashedDocuments.of(history), str(tmp_path / "index"))
    result = index.deduplicate(
        HashedDocuments.of(documents(spark, {2: "the  text"})), history
    )
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size") == [(2, 1, 1)]


def test_extended_index_includes_retained_documents_from_each_batch(spark, tmp_path):
    history = {1: "old text"}
    first_batch = HashedDocuments.of(documents(spark, history | {2: "withdrawn text"}))
    index = DigestIndex.build(first_batch, str(tmp_path / "first"))
    second_texts = {
        10: "old  text",
        11: "new text",
        12: "new  text",
        13: "withdrawn text",
    }
    batch = HashedDocuments.of(documents(spark, second_texts))
    result = index.deduplicate(batch, documents(spark, history))
    index = index.extended(result, str(tmp_path / "second"))

    third_texts = {
        20: "oldtext",
        21: "new   text",
        22: "withdrawn  text",
        23: "unseen text",
    }
    batch = HashedDocuments.of(documents(spark, third_texts))
    result = index.deduplicate(batch, documents(spark, history | second_texts))
    assert dict(collect_sorted_rows(result, "doc_id", "keep_id")) == {
        20: 1,
        21: 12,
        22: 13,
        23: 23,
    }
