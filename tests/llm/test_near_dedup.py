"""Tests for sketches, connected components and near-duplicate groups against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm import near_dedup, queries
from rowtide.llm.components import connected_components
from rowtide.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rowtide.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from rowtide.llm.sketch import (
    EMPTY_BIN,
    compute_fast_sketches,
    shingle_hashes,
    shingle_numbers,
)
from rowtide.session import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    collect_sorted_rows,
    fetch_sql_rows,
)


def shingle_set(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    }


@pytest.mark.parametrize("encode", [shingle_hashes, shingle_numbers])
@given(st.lists(st.text("abAÉé \n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6))
def test_shingle_encoding_preserves_intersection_sizes(encode, texts):
    actual = list(map(set, encode(pa.array(texts), 5)))
    expected = list(map(shingle_set, texts))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("size", [8, 80, 4000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    hashes = (
        np.random.default_rng(size).integers(0, 2**63, (200, size)).astype(np.uint64)
    )
    full_sketches = compute_fast_sketches(list(hashes), 160)
    subset_sketches = compute_fast_sketches(list(hashes[:, : size * 3 // 4]), 160)
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (full_sketches != EMPTY_BIN).all() and (subset_sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.15 * (0.75 * 0.25 / 160) ** 0.5


def test_single_shingle_fills_all_bins():
    assert (compute_fast_sketches([np.array([7], np.uint64)], 160) != EMPTY_BIN).all()


def test_components_converge_on_long_chains_and_hubs_across_partitions(spark):
    chain = random.Random(1).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300)),
        (5000, 5000),
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    expected = dict.fromkeys(range(1001, 1400), 1000) | dict.fromkeys(
        [*range(1, 300), 999], 0
    )
    assert sorted(collect_sorted_rows(actual)) == sorted(expected.items())


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus of near-threshold variants, overlapping windows and texts sharing a passage."""
    rng = random.Random(2)
    base, passage, chain_words = (random_words(rng, count) for count in (120, 70, 400))
    texts = [base] * 20 + [
        chain_words[start : start + 100] for start in range(0, 300, 12)
    ]
    for n_edits in [*range(1, 8)] * 25:
        edited = list(base)
        for position in rng.sample(range(0, 120, 6), n_edits):
            edited[position] = rng.choice(["this", "that"])
        texts.append(edited)
    texts += [passage + random_words(rng, rng.randrange(5, 60)) for _ in range(150)]
    rng.shuffle(texts)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}


def test_finds_all_near_duplicates_in_large_buckets(spark):
    docs = documents(spark, make_near_duplicate_corpus())
    assert collect_sorted_rows(find_near_duplicates(docs)) == fetch_sql_rows(
        NEAR_DUPLICATE_GROUPS, documents=docs
    )


def test_comparisons_stay_linear_in_large_groups(spark, monkeypatch):
    rng = random.Random(3)
    base = random_words(rng, 150)
    passage = random_words(rng, 80)
    texts = [base + random_words(rng, 3) for _ in range(600)]
    texts += [passage + random_words(rng, 40) for _ in range(600)]
    comparison_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(candidates, *args):
        comparison_counts.append(candidates.toDF("a", "b").distinct().count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    docs = documents(spark, dict(enumerate(map(" ".join, texts))))
    assert find_near_duplicates(docs).filter("kept").count() == 601
    assert sum(comparison_counts) < 8 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words_a = random_words(random.Random(4), 104)
    words_b = random_words(random.Random(5), 104)
    texts = dict(
        enumerate(map(" ".join, [words_a, words_a[:79], words_b, words_b[:78]]))
    )
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    shorter_docs = documents(spark, EDGE_CASE_TEXTS).filter("doc_id < 99")
    expected = fetch_sql_rows(NEAR_DUPLICATE_GROUPS, documents=shorter_docs)
    assert set(collect_sorted_rows(find_near_duplicates(docs))) == {
        *expected,
        (2**62, 59_996, 2**62, True),
    }
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(row.doc_id for row in deduped.collect()) == sorted(
        EDGE_CASE_TEXTS.keys() - {5}
    )


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = fetch_sql_rows(NEAR_DUPLICATE_GROUPS, documents=docs)
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, sample_dir))
        == expected
    )
