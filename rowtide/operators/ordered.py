"""Skew-resistant window functions.

`Window.partitionBy(key)` sends all rows of a key to one task, and in CDC data a single hot key or
log partition can account for a third of all rows. This module range-partitions the rows of such a
key into slices. The window function runs within each slice, and each slice is also aggregated to
one summary row. Running the same function over the summaries gives the values to carry across
slice boundaries.

Split points only affect how rows are distributed across tasks; results are always exact.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.session import get_shuffle_partitions

SLICES_PER_TASK = 4
MAX_SLICES = 32_768
MIN_SLICE_ROWS = 1_000
SAMPLES_PER_SLICE = 32

_SLICE_COL = "_slice"
_GROUP_COL = "_group"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    `within` applies it to a column over a window. `summarise` aggregates a slice's values, given
    their sort keys. `combine` merges the result within a slice with the result from other slices.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running(
    value: Column, agg_fn: Callable[[Column], Column], combine_fn: Callable[..., Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        within=lambda column, window: agg_fn(column).over(
            _preceding_rows_frame(window)
        ),
        summarise=lambda column, _sort_key: agg_fn(column),
        combine=combine_fn,
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return `columns` from the key's previous row as a struct, or null on its first row."""
    return SlicedWindowFunction(
        F.struct(*columns), lambda c, w: F.lag(c).over(w), F.max_by, F.coalesce
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return `columns` from the key's next row as a struct, or null on its last row."""
    return SlicedWindowFunction(
        F.struct(*columns), lambda c, w: F.lead(c).over(w), F.min_by, F.coalesce
    )


def last_before(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value in the key's preceding rows."""
    return SlicedWindowFunction(
        value,
        within=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarise=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Return the sum over the key's preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        within=lambda column, window: F.zeroifnull(
            F.sum(column).over(_preceding_rows_frame(window))
        ),
        summarise=lambda column, _sort_key: F.sum(column),
        combine=lambda local_sum, carried_sum: local_sum + F.zeroifnull(carried_sum),
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum over the key's preceding rows."""
    return _running(value, F.max, F.greatest)


def min_before(value: Column) -> SlicedWindowFunction:
    """Return the minimum over the key's preceding rows."""
    return _running(value, F.min, F.least)


def bisect_right_column(
    sorted_items: Sequence, item_type: str, value: Column
) -> Column:
    """Count the constants in `sorted_items` that are at most `value`, using binary search."""
    items = F.from_json(F.lit(json.dumps(sorted_items)), f"array<{item_type}>")
    steps = F.lit(
        [2**power for power in reversed(range(len(sorted_items).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(
            F.try_element_at(items, next_index) <= value, next_index
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys` in ascending `order`, with split points for skewed keys.

    The order columns must be non-null integers. Each split point in `cuts` is a key's hash followed
    by a value for each order column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Sequence[int]] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        slice_rows: int | None = None,
        n_rows: int | None = None,
    ) -> SlicedWindow:
        """Sample split points that give about `slice_rows` rows per slice, like a range partitioner.

        This reads the key and order columns twice, or once if `n_rows` is given, so pass the
        cheapest DataFrame with the same distribution as the rows to scan. By default a slice is a
        fraction of an average shuffle partition, and the number of split points is capped at about
        `MAX_SLICES` regardless of table size.
        """
        unsplit_window = cls(keys, order_cols)
        if n_rows is None:
            n_rows = rows.count()
        if slice_rows is None:
            n_slices = min(
                MAX_SLICES, SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
            )
            slice_rows = max(MIN_SLICE_ROWS, n_rows // n_slices)
        if n_rows <= slice_rows:
            return unsplit_window
        stride = min(SAMPLES_PER_SLICE, slice_rows)
        sample_df = rows.select(unsplit_window._point().alias("point")).sample(
            stride / slice_rows, seed=0
        )
        rank = F.row_number().over(
            Window.partitionBy(F.col("point")[0]).orderBy("point")
        )
        split_points_df = sample_df.withColumn("rank", rank).filter(
            F.col("rank") % stride == 0
        )
        return cls(
            keys,
            order_cols,
            sorted({tuple(row.point) for row in split_points_df.collect()}),
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice number column if missing. Successive scans of the result share one shuffle."""
        return (
            rows
            if _SLICE_COL in rows.columns
            else rows.withColumn(_SLICE_COL, self._slice_number())
        )

    def scan(self, rows: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. The order of ties within a key is nondeterministic."""
        value_cols = {f"_value_{name}": fn.value for name, fn in window_fns.items()}
        sliced_df = self.sliced(rows).withColumns(value_cols)
        window = Window.partitionBy(*self.keys, _SLICE_COL).orderBy(*self.order)
        windowed_df = sliced_df.withColumns(
            {
                name: fn.within(F.col(f"_value_{name}"), window)
                for name, fn in window_fns.items()
            }
        )
        if self.cuts:
            # Safe to broadcast: one row per slice of a split key, so at most two per split point.
            carried_df = F.broadcast(self._carried(sliced_df, window_fns))
            windowed_df = (
                windowed_df.withColumn(_GROUP_COL, F.struct(*self.keys, _SLICE_COL))
                .join(carried_df, _GROUP_COL, "left")
                .withColumns(
                    {
                        name: fn.combine(F.col(name), F.col(f"_carried_{name}"))
                        for name, fn in window_fns.items()
                    }
                )
            )
        return windowed_df.select(*rows.columns, *window_fns)

    def _key_hash(self) -> Column:
        return F.xxhash64(F.lit(0), *self.keys)

    def _point(self) -> Column:
        return F.array(
            self._key_hash(), *(F.col(name).cast("bigint") for name in self.order)
        )

    def _was_cut(self) -> Column:
        return self._key_hash().isin(
            sorted({split_point[0] for split_point in self.cuts})
        )

    def _slice_number(self) -> Column:
        """Return the number of split points at or before a row, or 0 if its key was not split."""
        if not self.cuts:
            return F.lit(0)
        slice_number = bisect_right_column(self.cuts, "array<bigint>", self._point())
        return F.when(self._was_cut(), slice_number).otherwise(0)

    def _carried(
        self, sliced_df: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """For each slice of a split key, evaluate the window functions over the key's other slices."""
        sort_key = F.struct(*self.order)
        agg_exprs = [
            fn.summarise(F.col(f"_value_{name}"), sort_key).alias(name)
            for name, fn in window_fns.items()
        ]
        summaries_df = (
            sliced_df.filter(self._was_cut())
            .groupBy(*self.keys, _SLICE_COL)
            .agg(*agg_exprs)
        )
        # One row per slice limits this window to about `MAX_SLICES` rows, even with a single key.
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        return summaries_df.select(
            F.struct(*self.keys, _SLICE_COL).alias(_GROUP_COL),
            *(
                fn.within(F.col(name), summary_window).alias(f"_carried_{name}")
                for name, fn in window_fns.items()
            ),
        )


def apply_sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Fit a sliced window and apply the window functions. `rows` should be cheap to re-read."""
    return SlicedWindow.fit(rows, keys, order_cols).scan(rows, **window_fns)
