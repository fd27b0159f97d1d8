"""Tests for Bloom-filtered key sets, deduplication by id and the word cache."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rowtide.llm.arrays import WordCache, split_words
from rowtide.llm.identity import prepare_texts, deduplicate_by_id
from rowtide.llm.sieve import MAX_KEYS, BloomFilteredKeySet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
)


@pytest.mark.parametrize("max_keys", [MAX_KEYS, 10])
def test_removal_is_exact_with_and_without_bloom_filter(spark, max_keys):
    df = spark.range(5000).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    remaining = BloomFilteredKeySet(spark.range(0, 5000, 7), max_keys).remove_from(
        df, "id"
    )
    assert {row.id for row in remaining.collect()} == {
        None,
        *(n for n in range(5000) if n % 7),
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates = BloomFilteredKeySet(spark.range(0, 20_000, 20)).narrow(
        spark.range(20_000), "id"
    )
    assert candidates.filter("id % 20 = 0").count() == 1000
    assert candidates.count() < 1400


def test_deduplicates_to_one_text_per_id(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert collect_sorted_rows(prepare_texts(docs)) == sorted(
        EDGE_CASE_TEXTS.items(), key=repr
    )
    dotted_column_docs = docs.selectExpr("*", "map('k', 1) AS `a.b`")
    assert deduplicate_by_id(dotted_column_docs).columns == dotted_column_docs.columns


@pytest.mark.parametrize("max_bytes, n_computed", [(1000, 3), (0, 5)])
def test_word_cache_returns_same_results_when_full(max_bytes, n_computed):
    computed = []
    cache = WordCache(
        lambda words: computed.extend(words) or pc.utf8_upper(words), max_bytes
    )
    for text in ("a b a", " c\tb a "):
        words, _ = split_words(pa.array([text, None]))
        assert cache(words).to_pylist() == text.upper().split()
    assert len(computed) == n_computed
