"""Tests for source mixing against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from rowtide.llm.mixing import apply_mix, weights_by_source, plan_mix
from rowtide.llm.queries import plan_training_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
)


def compute_redistributed_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sizes.total()
    while True:
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["B", "B", "a", "é", "Ａ", "𝔘", None]
    rows = [
        (n, "word " * rng.randrange(30), rng.choice(sources)) for n in range(100, 6000)
    ]
    return documents(spark, [*rows, (99, "", "wordless")])


def test_each_source_is_sampled_to_its_exact_budget(skewed):
    plan = plan_training_mix(skewed).collect()
    sizes = Counter()
    sampled_words = Counter()
    partial_doc_counts = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        partial_doc_counts[row.source] += bool(row.size and row.taken % row.size)
    targets = compute_redistributed_targets(sizes)
    assert max(partial_doc_counts.values()) == 1
    assert sampled_words == pytest.approx(targets, abs=0.5)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = sampled_words[row.source] // max(1, row.source_size)
        assert epochs * row.size <= row.taken <= min(2, epochs + 1) * row.size


def test_plan_is_independent_of_partitioning_and_uses_no_python_udfs(skewed):
    plan = plan_training_mix(skewed)
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        plan_training_mix(skewed.repartition(3))
    )
    physical_plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "Arrow" not in physical_plan


def test_plan_respects_source_weights_and_seed(skewed):
    plans = [
        plan_mix(skewed, weights_by_source({"hot": 1}), share=0.1, seed=seed)
        for seed in (0, 1)
    ]
    sample_a, sample_b = (
        set(collect_sorted_rows(plan.filter("taken > 0"), "doc_id", "source"))
        for plan in plans
    )
    assert {source for _, source in sample_a} == {"hot"}
    assert len(sample_a & sample_b) < len(sample_a) / 2


def test_mix_matches_planned_word_counts_for_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    plan = plan_training_mix(docs)
    mixed = apply_mix(docs, plan)
    word_counts = Counter()
    for row in mixed.collect():
        assert (
            EDGE_CASE_TEXTS[row.doc_id].startswith(row.text) and row["size"] == "extra"
        )
        word_counts[row.doc_id] += len(row.text.encode().split())
    assert mixed.columns == docs.columns
    assert {doc_id: word_counts[doc_id] for doc_id in EDGE_CASE_TEXTS} == dict(
        collect_sorted_rows(plan, "doc_id", "taken")
    )
    assert 60_000 < word_counts[2**62] < 120_000


@pytest.mark.parametrize(
    "share, max_epochs, seed", [(0.2, 1, 0), (1.5, 2, 7), (9, 3.5, 2**40)]
)
def test_mix_matches_plan_without_shuffling_texts(skewed, share, max_epochs, seed):
    weights = weights_by_source({"hot": 3, "a": 0}, default=1)
    plan = plan_mix(skewed, weights, share=share, max_epochs=max_epochs, seed=seed)
    mixed = apply_mix(skewed, plan)
    word_counts = Counter()
    for row in mixed.collect():
        word_counts[row.doc_id] += len(row.text.split())
    assert dict(word_counts) == dict(
        collect_sorted_rows(plan.filter("taken > 0"), "doc_id", "taken")
    )
    physical_plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in physical_plan and "hashpartitioning" not in physical_plan
    )
