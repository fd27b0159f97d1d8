"""Helpers for working with several columns at once."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Return whether all of the columns are non-null."""
    return all_of(map(F.isnotnull, columns))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def flatten_with_prefix(
    struct_col: str, field_names: Iterable[str], prefix: str
) -> list[Column]:
    """Flatten the given struct fields into top-level columns with a common prefix."""
    return [F.col(struct_col)[name].alias(f"{prefix}{name}") for name in field_names]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
