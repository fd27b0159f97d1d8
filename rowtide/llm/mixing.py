"""Mixing sources to target weights, with built-in functions only.

Each source is put in a hash-random order and read from its start, epoch after epoch, until its
budget is spent to the word. The place of the cut follows from prefix sums of the sizes, which run
over ranges of that order, so a source of any size stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.identity import deduplicate_by_id
from rowtide.operators.joins import lookup_join
from rowtide.session import materialize, get_shuffle_partitions

MAX_DOCS_PER_RANGE = 1_000_000

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]++"


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Weights by source name; other sources, and rows without one, weigh `default`."""
    table = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    return F.coalesce(F.try_element_at(table, F.col("source")), F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Weights dealt in turn to the sources, in code point order with the null source last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.get(F.lit([float(weight) for weight in weights]), rank % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how many words the mix takes of each document (`doc_id`, `text`, `source`).

    The sources divide `share` times all words by `weight`, an expression over one row per source
    with `source` and `source_size`. No source gives more than `max_epochs` times its size; what it
    cannot give is divided among the others. A weight that is null or not positive gives nothing.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (with repeats), `source` and `seed`.
    A source's `taken` add up to its rounded target, whatever the layout of the input. Rows without
    a source form one source, and a null text has no words. Rows without an id are left out, and of
    rows that share an id the one with the greatest text counts.
    """
    words = F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN))
    sized = deduplicate_by_id(docs).select(
        "doc_id",
        F.col("source").cast("string"),
        F.coalesce(words, F.lit(0)).cast("bigint").alias("size"),
        _sampling_hash(F.lit(seed)).alias("draw"),
    )
    sized = materialize(sized, "sizes")
    targets = materialize(
        _allocate_word_budgets(sized, weight, share, max_epochs), "targets"
    )
    size = F.col("size")
    source_size = F.col("source_size")
    docs_per_range = min(
        MAX_DOCS_PER_RANGE,
        sized.count() // get_shuffle_partitions(docs.sparkSession) + 1,
    )
    placed = _with_cumulative_words(
        lookup_join(sized, targets, ["source"]), docs_per_range
    )

    budget = F.least(
        F.round("target").cast("bigint"), F.floor(max_epochs * source_size)
    )
    epochs = F.call_function("div", budget, F.greatest(source_size, F.lit(1)))
    left = budget - epochs * source_size - F.col("before")
    taken = epochs * size + F.least(size, F.greatest(left, F.lit(0)))
    planned = placed.withColumns({"taken": taken, "seed": F.lit(seed)})
    return planned.select(
        "doc_id", size, source_size, "target", "taken", "source", "seed"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of the mix, with the columns of `docs`, given the whole plan for these documents.

    A document appears, under its own id, once for each epoch that takes it. The one at a source's
    cut ends after its last taken word. Documents without words are in no mix.

    The plan is reduced to one cut per source, and each document compares its own draw with that.
    Texts therefore stay where they are read, unless the sources are too many to broadcast.
    """
    text = F.col("row.text")
    source = F.col("source").cast("string")
    rows = deduplicate_by_id(docs).select("doc_id", source, F.struct("*").alias("row"))
    placed = lookup_join(
        rows.filter(text.rlike(_WORD_PATTERN)),
        materialize(_get_source_cutoffs(plan), "cuts"),
        ["source"],
    )
    place = _place()
    epoch = F.col("epoch")
    last_epoch = F.col("last_epoch")
    epochs = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    taken = epochs.filter((epoch < last_epoch) | (place <= F.col("place")))
    is_cut = (epoch == last_epoch) & (place == F.col("place")) & (F.col("n_words") > 0)
    first_words = F.format_string(
        f"^(?:[{_WHITESPACE_CHARS}]*+{_WORD_PATTERN}){{%d}}+", "n_words"
    )
    cut = F.when(is_cut, F.regexp_substr(text, first_words)).otherwise(text)
    return taken.select(F.col("row").withField("text", cut).alias("row")).select(
        "row.*"
    )


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64(seed, F.col("doc_id").cast("bigint"))


def _place() -> Column:
    """What orders a source's documents within an epoch."""
    return F.struct(_sampling_hash(F.col("seed")).alias("draw"), "doc_id")


def _get_source_cutoffs(plan: DataFrame) -> DataFrame:
    """Where the reading of each source ends. `n_words` is 0 if its last document is whole."""
    size, taken = F.col("size"), F.col("taken")
    end = F.struct(
        F.call_function("div", taken - 1, size).alias("last_epoch"),
        _place().alias("place"),
        (taken % size).alias("n_words"),
    )
    ends = plan.filter(taken > 0).groupBy("source", "seed").agg(F.max(end).alias("end"))
    return ends.select("source", "seed", "end.*")


def _with_cumulative_words(sized: DataFrame, docs_per_range: int) -> DataFrame:
    """Add `before`: the words of the source's documents with a lesser draw.

    Draws are uniform, so equal ranges of them hold equal shares of a source. Each range is sorted
    on its own, and a second prefix sum, over one total per range, tells it where it starts.
    """
    n_ranges = F.ceil(F.col("n_docs") / docs_per_range)
    ranged = sized.withColumn(
        "range", F.floor((F.col("draw") / 2.0**64 + 0.5) * n_ranges)
    )

    def earlier(partition: list[str], *order: str) -> Column:
        rows = Window.partitionBy(*partition).orderBy(*order)
        return F.sum("size").over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    keys = ["source", "range"]
    totals = ranged.groupBy(*keys).agg(F.sum("size").alias("size"))
    bases = totals.select(*keys, earlier(["source"], "range").alias("base"))
    summed = ranged.withColumn("within", earlier(keys, "draw", "doc_id"))
    return lookup_join(summed, bases, keys).withColumn(
        "before", F.col("base") + F.col("within")
    )


def _allocate_word_budgets(
    sized: DataFrame, weight: Column, share: float, max_epochs: float
) -> DataFrame:
    """Fill the sources to a common level of words per weight, each up to its limit.

    Sources reach their limits in the order of limit per weight. Supposing that any first few are
    full gives a lower bound of the level, and the right few give the level itself. These windows
    hold one row per source.
    """
    measures = F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    sources = sized.groupBy("source").agg(*measures)
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    limit = F.when(
        F.col("weight") > 0, float(max_epochs) * F.col("source_size")
    ).otherwise(0.0)
    filling = Window.orderBy(F.try_divide(limit, F.col("weight")), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = share * F.sum("source_size").over(every) - F.zeroifnull(
        F.sum(limit).over(earlier)
    )
    weight_left = F.sum("weight").over(every) - F.zeroifnull(
        F.sum("weight").over(earlier)
    )
    bounded = sources.withColumn("bound", F.try_divide(words_left, weight_left))
    target = F.least(limit, F.col("weight") * F.max("bound").over(every))
    return bounded.select("source", "source_size", "n_docs", target.alias("target"))
