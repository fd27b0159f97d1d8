"""Test the string kernel against brute force, and the classifier on held-out and obfuscated text."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.llm import queries
from rowtide.llm.string_kernel import SubsequenceKernel
from rowtide.llm.toxicity import (
    REJECT_THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_sorted_rows

# The sentences built from these words, and the obfuscated variants, are synthetic test data.
INSULTS = ["idiot", "stupid", "moron", "worthless"]
BENIGN_WORDS = """
    you are a the this that is so very my our friend teacher idea idiom studio student morning moon
    worthy world less kind clever garden window river music paper today always never quite rather
""".split()
LABEL_SCHEMA = "doc_id bigint, toxic int"


def compute_unit_vector(word, kernel):
    padded_word, weights = f"^{word}$", Counter()
    for indices in combinations(range(len(padded_word)), kernel.length):
        skips = indices[-1] - indices[0] + 1 - kernel.length
        if skips <= kernel.max_skips:
            weights[tuple(padded_word[i] for i in indices)] += kernel.decay**skips
    return {
        subseq: weight / math.hypot(*weights.values())
        for subseq, weight in weights.items()
    }


@given(*[st.lists(st.text("abé𝔘", max_size=9), min_size=1, max_size=5)] * 2)
def test_kernel_counts_weighted_common_subsequences(words, landmarks):
    kernel = SubsequenceKernel()
    rows, columns = (
        [compute_unit_vector(word, kernel) for word in word_list]
        for word_list in (words, landmarks)
    )
    expected = [
        [sum(w * c.get(subseq, 0) for subseq, w in r.items()) ** 2 for c in columns]
        for r in rows
    ]
    (matrix,) = kernel.blocks(words, landmarks)
    np.testing.assert_allclose(matrix, expected, atol=1e-9)


@pytest.fixture(scope="module")
def sentences(spark):
    rng = random.Random(1)
    texts = {}
    for doc_id in range(600):
        words = rng.choices(BENIGN_WORDS, k=rng.randint(3, 14))
        words[rng.randrange(len(words))] = rng.choice(
            BENIGN_WORDS if doc_id % 4 else INSULTS
        )
        texts[doc_id] = " ".join(words).capitalize() + "."
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts] + [
        (0, 0),
        (None, 1),
        (1, None),
    ]
    return documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(sentences):
    return fit_toxicity(*sentences)


SPLIT_INSULTS = [
    "i.d.i.o.t",
    "i d i o t",
    "stu-pid",
    "stu pid",
    "m oron",
    "m o r r o n",
]
PADDED_INSULTS = ["IDIOT!", "stuupid", "mo1ron", "morxon", "so,worthless"]


@pytest.mark.parametrize("word", SPLIT_INSULTS + PADDED_INSULTS)
def test_detects_obfuscated_insults(model, word):
    assert (
        model.scores(pa.array([f"You are the {word} my friend"]))[0] >= REJECT_THRESHOLD
    )


@pytest.mark.parametrize(
    "word", ["idiom", "studio", "morning", "worthy", "unseen", "a b c d e"]
)
def test_similar_benign_words_score_low(model, word):
    assert model.scores(pa.array([f"You are the {word} my friend"]))[0] < 0.3


def test_letters_are_not_joined_across_documents(model):
    assert model.scores(pa.array(["you are i d", "i o t today"])).max() < 0.3


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, "you stupid moron")])
    scores = docs.select("text", toxicity_score(spark, model, F.col("text"))).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert [score for text, score in scores if not (text or "").strip()] == [0, 0, 0]
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("condition", ["false", "toxic = 0", "toxic = 1"])
def test_scores_are_zero_when_training_data_lacks_a_class(sentences, condition):
    docs, labels = sentences
    degenerate_model = fit_toxicity(docs, labels.filter(condition))
    assert degenerate_model.scores(pa.array(["you idiot", None])).tolist() == [0, 0]


def test_training_on_bounded_sample_is_independent_of_partitioning(sentences):
    docs, labels = sentences
    config = TrainingConfig(max_texts=100, max_bytes=3000)
    model_a, model_b = (
        fit_toxicity(docs.repartition(n), labels, config) for n in (1, 5)
    )
    np.testing.assert_allclose(model_a.weights, model_b.weights)


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = queries.read_corpus_table(spark, large_dir, "labels")
    held_out_df = (
        queries.score_toxicity(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    predictions = collect_sorted_rows(held_out_df, "quality", "toxic", "predicted")
    confusion = Counter(row[1:] for row in predictions)
    by_quality = Counter(predictions)
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.97
    assert by_quality[1, 1, 1] / (by_quality[1, 1, 1] + by_quality[1, 1, 0]) > 0.95
    # Overall recall is lower: about 5% of toxic labels are on garbled text with no insult left.
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.93
