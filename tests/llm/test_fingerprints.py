"""Tests for fingerprint order independence, incremental updates and similarity."""

import pytest
from pyspark.sql import functions as F

from rowtide.llm.fingerprints import (
    checksum,
    fingerprint_texts,
    fingerprint_similarity,
    update_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_sorted_rows


def checksums(docs):
    fingerprints = fingerprint_texts(docs, ["doc_id"], fingerprint="text")
    return collect_sorted_rows(
        fingerprints.select("doc_id", checksum(F.col("fingerprint")))
    )


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    texts = ["a\nb\nb", "b\na\n\nb\n", "a\nb", "a\na\nb", "ab\nb", None, "", "\n"]
    digests = [
        digest for _, digest in checksums(documents(spark, dict(enumerate(texts))))
    ]
    assert [digests.index(digest) for digest in digests] == [0, 0, 2, 3, 4, 5, 5, 5]


def test_incremental_update_matches_full_recompute(spark):
    long_text = "\n".join(map(str, range(5000)))
    edits = [
        (1, "a\nb\nc", "b", "x\ny", "a\nx\ny\nc"),
        (2, "a\na", "a\na", None, ""),
        (3, None, None, "new", "new"),
        (4, f"{long_text}\nend", long_text, "", "end"),
    ]
    df = spark.createDataFrame(edits, ["doc_id", "old", "gone", "new", "text"])
    original = fingerprint_texts(df, ["doc_id", "gone", "new"], fingerprint="old")
    updated = update_fingerprints(original, ["doc_id"], removed="gone", added="new")
    assert collect_sorted_rows(updated) == collect_sorted_rows(
        fingerprint_texts(df, ["doc_id"], fingerprint="text")
    )


def test_similarity_approximates_paragraph_jaccard(spark):
    def make_text(start):
        return "\n".join(f"paragraph {i:05}" for i in range(start, start + 100))

    pairs = [(shift, make_text(0), make_text(shift)) for shift in (0, 10, 50, 100)] + [
        (200, make_text(0), None)
    ]
    df = spark.createDataFrame(pairs, "shift int, one string, other string")
    fingerprints = fingerprint_texts(df, ["shift"], one="one", other="other")
    actual = dict(
        collect_sorted_rows(
            fingerprints.select(
                "shift", fingerprint_similarity(F.col("one"), F.col("other"))
            )
        )
    )
    assert actual[0] == 1 and actual[200] == 0
    assert actual == pytest.approx(
        {0: 1, 10: 90 / 110, 50: 50 / 150, 100: 0, 200: 0}, abs=0.15
    )


def test_returns_one_fingerprint_per_row_for_edge_case_and_empty_input(spark):
    assert len(checksums(documents(spark, EDGE_CASE_ROWS))) == len(EDGE_CASE_ROWS)
    assert checksums(documents(spark, [])) == []
