"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence is as toxic as its most toxic word, so training uses multiple-instance learning: every
word in a clean sentence must be negative, and a toxic sentence needs at least one positive word
(its witness). Labels may also be given per document, in which case the toxic sentences are
identified first. A text's score is a logistic function of its word margins, fitted to the same
labels.

Obfuscated toxic words are detected in two ways. Split words are rejoined first: punctuation inside
a word is ignored, and spaced-out letters or the two halves of a toxic word are concatenated. The
kernel then handles inserted or repeated letters.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    CACHE_BYTES,
    WordCache,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from rowtide.llm.string_kernel import KernelMachine, SubsequenceKernel
from rowtide.llm.texts import sanitize_text
from rowtide.llm.workers import prepare_workers, iter_slices, task_memory
from rowtide.session import materialize

REJECT_THRESHOLD = 0.7

SCORE_BATCH_BYTES = 5 * 1024 * 1024
WINDOW_LETTERS = 24
MIN_SPACED_LETTERS = 4
# Cap each word's contribution so one frequent toxic word cannot flag all words with its prefix.
MAX_STEM_VOTES = 3

# Bit flags for the roles a fragment can have in a split toxic word.
_LETTER = 1
_FIRST_HALF = 2
_SECOND_HALF = 4
_WHOLE = 8

_LETTER_RUN_PATTERN = re.compile(r"[^\W\d_]+")
_SENTENCE_BREAK_PATTERN = re.compile(r"[.!?]\s|\n")


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and SVM hyperparameters.

    The model is fitted in a single process, on a hash-based sample of at most `max_texts` texts and
    `max_bytes` bytes per class. Scoring runs on the full dataset.
    """

    max_texts: int = 2_500
    max_bytes: int = 12 * 1024 * 1024
    n_landmarks: int = 768
    n_examples: int = 6_000
    cost: float = 8.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass
class ToxicityModel:
    """A word-level SVM and the logistic regression weights that turn its margins into a score.

    `halves` flags the fragments to join with a neighbour, and the whole words they must form.
    """

    machine: KernelMachine
    halves: Mapping[str, int]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text. Texts without words score 0."""
        features = self.evidence(texts)
        return _sigmoid(features @ self.weights) * (features[:, -1] > 0)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: bias, top two word scores, log total score and log length."""
        rows = []
        for chunk in iter_slices(texts, SCORE_BATCH_BYTES):
            words, offsets = split_words(chunk)
            word_scores = self._hits(words, offsets)
            for start, end in pairwise(offsets.tolist()):
                top_scores = [0.0, 0.0, *np.sort(word_scores[start:end])[-2:]][-2:]
                log_total = math.log1p(word_scores[start:end].sum(dtype=np.float64))
                rows.append(
                    (1.0, *top_scores, log_total, math.log1p((end - start) / 100))
                )
        return np.array(rows).reshape(len(texts), 5)

    def _hits(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the confidence that each word is toxic or starts a split toxic word."""
        scores, roles = (
            np.array(field) for field in self._word_ratings(words).flatten()
        )

        def mark_continuations(prev_role: int, next_role: int) -> np.ndarray:
            mask = np.zeros(len(words) + 1, bool)
            mask[1:-1] = (roles[:-1] & prev_role > 0) & (roles[1:] & next_role > 0)
            mask[offsets] = False
            return mask

        def score_spans(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
            parts = words.take(concat_ranges(starts, lengths))
            joined = pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(lengths), parts), ""
            )
            return list(map(np.array, self._word_ratings(joined).flatten()))

        starts, ends = (
            np.flatnonzero(np.diff(mark_continuations(_LETTER, _LETTER)))
            .reshape(-1, 2)
            .T
        )
        is_spaced = ends - starts + 1 >= MIN_SPACED_LETTERS
        scores[starts[is_spaced]], _ = score_spans(
            starts[is_spaced], (ends - starts + 1)[is_spaced]
        )
        starts = np.flatnonzero(mark_continuations(_FIRST_HALF, _SECOND_HALF)) - 1
        pair_scores, pair_roles = score_spans(starts, np.full_like(starts, 2))
        np.maximum.at(scores, starts, pair_scores * (pair_roles & _WHOLE > 0))
        return scores

    @cached_property
    def _word_ratings(self) -> WordCache:
        variant_cache = WordCache(
            partial(_score_variants, self.machine), CACHE_BYTES // 2
        )
        return WordCache(
            partial(_score_words, variant_cache, self.halves), CACHE_BYTES // 3
        )

    def __getstate__(self) -> dict:
        return {"machine": self.machine, "halves": self.halves, "weights": self.weights}


def fit_toxicity(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to sentences or documents (`doc_id`, `text`) and labels (`doc_id`, `toxic`).

    Rows with nulls are ignored, duplicate rows count once, and conflicting labels resolve to toxic.
    If either class has no examples, training is skipped and the model scores every text 0.
    """
    (clean, toxic), log_odds_shift = _sample_training_texts(texts, labels, config)
    witnesses, clean_words = _label_sentences(clean, toxic)
    if not witnesses or not clean_words:
        untrained_svm = KernelMachine(config.kernel, [""], np.zeros(1))
        return ToxicityModel(untrained_svm, {}, np.array([-np.inf, 0, 0, 0, 0]))
    with task_memory():
        svm = _fit_kernel_machine(witnesses, clean_words, config)
        model = ToxicityModel(
            svm, _build_fragment_roles(witnesses, clean_words), np.zeros(5)
        )
        features = [
            model.evidence(pa.array(batch)) for batch in batched(clean + toxic, 500)
        ]
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    weights = _fit_logistic(np.vstack(features), labels)
    weights[0] += log_odds_shift
    return replace(model, weights=weights)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return a column that scores each full text from 0 to 1, or 0 if null or without words."""
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            yield from (
                pa.array(broadcast_model.value.scores(texts)) for texts in batches
            )

    return score(sanitize_text(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, preserving all columns. Does not shuffle."""
    return docs.filter(
        toxicity_score(docs.sparkSession, model, F.col("text")) < threshold
    )


def _score_variants(machine: KernelMachine, spellings: pa.Array) -> pa.Array:
    margins = machine.margins(spellings.to_numpy(zero_copy_only=False))
    return pa.array(np.clip(margins + 0.5, 0, 1).astype(np.float32))


def _score_words(
    spelling_hits: WordCache, roles: Mapping[str, int], words: pa.Array
) -> pa.Array:
    """Return each word's `hit` (toxicity confidence from 0 to 1) and `role` (fragment flags)."""
    variants = [
        _get_word_variants(word) for word in words.to_numpy(zero_copy_only=False)
    ]
    scores = spelling_hits(
        pa.array(chain.from_iterable(variants), pa.string())
    ).to_numpy()
    max_scores = np.maximum.reduceat(
        scores, lengths_to_offsets(list(map(len, variants)))[:-1]
    )
    role_flags = [
        roles.get(first, 0) | _LETTER * (len(first) == 1) for first, *_ in variants
    ]
    return pa.StructArray.from_arrays(
        [max_scores, np.array(role_flags, np.uint8)], ["hit", "role"]
    )


def _get_word_variants(word: str) -> list[str]:
    """Return a word's letters-only form (as sliding windows if very long) and its letter runs."""
    runs = _LETTER_RUN_PATTERN.findall(word.lower())
    letters = "".join(runs)
    if len(letters) <= WINDOW_LETTERS:
        return runs if len(runs) == 1 else [letters, *runs]
    starts = range(0, len(letters), WINDOW_LETTERS // 2)
    windows = (letters[start : start + WINDOW_LETTERS] for start in starts)
    return list(
        dict.fromkeys(chain(windows, (r for r in runs if len(r) <= WINDOW_LETTERS)))
    )


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[list[str]], float]:
    """Return clean and toxic text samples, and the log-odds correction for their sampling rates."""
    texts = texts.select("doc_id", F.col("text").cast("string"))
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = materialize(
        doc_labels.dropna().join(texts, "doc_id", "left_semi"), "labels"
    )
    id_hash = F.xxhash64("doc_id")
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(id_hash, "doc_id")
        .limit(config.max_texts)
        for label in (False, True)
    )
    sampled = texts.dropna().join(F.broadcast(clean.union(toxic)), "doc_id")
    sampled = sampled.groupBy("doc_id", "toxic").agg(
        F.max(sanitize_text("text")).alias("text")
    )
    sampled = materialize(
        sampled.filter(F.octet_length("text") <= config.max_bytes), "sample"
    )
    cum_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(id_hash)
    )
    in_budget = sampled.select(
        "doc_id", (cum_bytes <= config.max_bytes).alias("fits")
    ).filter("fits")
    rows = sampled.join(F.broadcast(in_budget), "doc_id", "left_semi").collect()
    by_class = [
        sorted(row.text for row in rows if row.toxic == label)
        for label in (False, True)
    ]
    if not all(by_class):
        return by_class, 0.0
    totals = dict(doc_labels.groupBy("toxic").count().collect())
    return by_class, math.log(
        totals[True] / len(by_class[1]) * len(by_class[0]) / totals[False]
    )


def _count_sentence_frequencies(texts: Sequence[str]) -> Counter:
    """Count the distinct sentences containing each word, so duplicate texts count once."""
    sentences = {
        sentence
        for text in texts
        for sentence in _SENTENCE_BREAK_PATTERN.split(text.lower())
    }
    return Counter(chain.from_iterable(map(_extract_words, sentences)))


def _extract_words(text: str) -> set[str]:
    return {
        word
        for word in _LETTER_RUN_PATTERN.findall(text)
        if 1 < len(word) <= WINDOW_LETTERS
    }


def _get_stems(word: str) -> list[str]:
    return [f"{word} ", *(word[:length] for length in range(4, min(len(word), 8) + 1))]


def _label_sentences(
    clean: Sequence[str], toxic: Sequence[str]
) -> tuple[Counter, Counter]:
    """Return counts of the witness words in toxic sentences and of all words in clean sentences.

    A word is scored by a log-likelihood ratio (LLR) that measures how overrepresented it, or its
    stem, is in toxic texts. Sentences in a toxic text are labelled toxic if they contain a word
    that reaches the significance threshold. If none does, the one with the top-scoring word is.
    """
    clean_words = _count_sentence_frequencies(clean)
    toxic_words = _count_sentence_frequencies(toxic)
    if not clean_words or not toxic_words:
        return Counter(), clean_words
    prior = toxic_words.total() / (toxic_words.total() + clean_words.total())
    clean_stems, toxic_stems = Counter(), Counter()
    for words, stems in ((clean_words, clean_stems), (toxic_words, toxic_stems)):
        for word, count in words.items():
            full_word, *prefixes = _get_stems(word)
            stems[full_word] = count
            for prefix in prefixes:
                stems[prefix] += min(count, MAX_STEM_VOTES)

    def compute_llr(n_toxic: int, n_clean: int, min_ratio: float) -> float:
        if n_toxic * (1 - prior) < min_ratio * n_clean * prior:
            return 0.0
        outcomes = (n_toxic, prior), (n_clean, 1 - prior)
        return sum(
            n * math.log(n / (n_toxic + n_clean) / rate) for n, rate in outcomes if n
        )

    word_llrs = {
        word: max(
            compute_llr(toxic_stems[stem], clean_stems[stem], 8)
            for stem in _get_stems(word)
        )
        for word, count in toxic_words.items()
        if compute_llr(count, clean_words[word], 4)
    }
    llr_threshold = math.log(len(toxic_stems))
    witnesses = {word for word, llr in word_llrs.items() if llr >= llr_threshold}
    uncovered = [
        w for text in toxic if witnesses.isdisjoint(w := _extract_words(text.lower()))
    ]
    for words in uncovered:
        witnesses.update(
            sorted(words & word_llrs.keys(), key=lambda w: (word_llrs[w], w))[-1:]
        )
    return Counter({word: toxic_words[word] for word in witnesses}), clean_words


def _build_fragment_roles(witnesses: Counter, clean_words: Counter) -> dict[str, int]:
    """Map toxic words and their halves to role flags, skipping splits into two clean words."""
    roles = defaultdict(int, dict.fromkeys(witnesses, _WHOLE))
    for word in witnesses:
        for first, second in ((word[:pos], word[pos:]) for pos in range(1, len(word))):
            if any(
                len(half) > 1 and half not in clean_words for half in (first, second)
            ):
                roles[first] |= _FIRST_HALF
                roles[second] |= _SECOND_HALF
    return dict(roles)


def _fit_kernel_machine(
    witnesses: Counter, clean_words: Counter, config: TrainingConfig
) -> KernelMachine:
    """Fit the SVM on witness words, augmented with letter insertions, against hard negatives."""
    positives = sorted(witnesses, key=lambda word: (-witnesses[word], word))[
        : config.n_examples
    ]
    positive_landmarks = positives[: config.n_landmarks * 2 // 3]
    negatives = sorted(clean_words.keys() - witnesses.keys())
    blocks = config.kernel.blocks(negatives, positive_landmarks)
    similarity = np.concatenate([[], *(block.max(axis=1) for block in blocks)])
    counts = np.array([clean_words[word] for word in negatives])
    ranking = np.argsort(-similarity * (1 + np.log(counts)), kind="stable")[
        : config.n_examples
    ]
    hard_negatives = [negatives[index] for index in ranking]
    rng = random.Random(0)
    costs = {
        word[:pos]
        + rng.choice(string.ascii_lowercase)
        + word[pos:]: math.log(witnesses[word])
        for word in positive_landmarks
        for pos in range(1, len(word))
        if witnesses[word] > 1
    }
    costs |= {word: math.sqrt(witnesses[word]) for word in positives}
    costs |= {word: -math.sqrt(clean_words[word]) for word in hard_negatives}
    landmarks = (positive_landmarks + hard_negatives)[: config.n_landmarks]
    scaled_costs = config.cost * np.array(list(costs.values()))
    return KernelMachine.fit(config.kernel, landmarks, list(costs), scaled_costs)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.05
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        hessian = features.T * (predicted * (1 - predicted)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, (predicted - labels) @ features + penalty * weights
        )
    return weights
