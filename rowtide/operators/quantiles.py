"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import lookup_join
from rowtide.operators.ordered import apply_sliced_window, sum_before
from rowtide.session import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's row count `n` and nearest-rank percentiles of a non-null integer column.

    Spark's exact `percentile` holds all of a group's values in one task's memory. This instead
    counts each distinct value and computes cumulative counts with a sliced window.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    counts_df = materialize(counts_df, "value-counts")
    ranked_df = apply_sliced_window(
        counts_df, keys, [value_col], smaller=sum_before(F.col("copies"))
    )
    with_totals_df = lookup_join(
        ranked_df, counts_df.groupBy(*keys).agg(F.sum("copies").alias("n")), keys
    )
    cumulative_count = F.col("smaller") + F.col("copies")
    return with_totals_df.groupBy(*keys, "n").agg(
        *(
            F.min(
                F.when(
                    cumulative_count * 100 >= F.col("n") * percentile, F.col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
