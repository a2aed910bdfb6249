"""Ordered window functions that handle skewed groups.

A window processes each group in a single task, which fails when one group holds a third of the
table. ``SlicedWindow`` detects skewed groups by sampling and range-partitions them into evenly
sized slices. Windows run within each slice, and state from the group's other slices (a running
total, the last value) is joined in from a table with one row per slice. Sampling affects only
the slice boundaries; results are exact. Groups that are not skewed are not split.

The task count scales with the row count, so the sort size per task does not grow with the table.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    expr,
    from_json,
    lit,
    sort_array,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from airshed.operators.joins import join_null_safe
from airshed.runtime import settings
from airshed.runtime.scratch import materialize

# A group is hot (skewed) if it has more than one task's share of the rows.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowAggregate:
    """The sum of ``value`` over a window frame if ``additive``, else its last non-null value."""

    value: str
    additive: bool
    frame: str
    backwards: bool = False

    def within(self, partition_cols: Sequence[str], order: Sequence[str]) -> str:
        """Return SQL for the partial result within one slice."""
        return self._window(self.value, self.frame, partition_cols, order)

    def summary(self, order: Sequence[str]) -> str:
        """Return SQL that aggregates a slice into the value it contributes to other slices."""
        if self.additive:
            return f"sum({self.value})"
        agg_func = "min_by" if self.backwards else "max_by"
        non_null_filter = f"FILTER (WHERE {self.value} IS NOT NULL)"
        return f"{agg_func}({self.value}, struct({', '.join(order)})) {non_null_filter}"

    def carried(self, summary_col: str, keys: Sequence[str]) -> str:
        """Return SQL for a slice's carry-over value, computed from the per-slice summaries."""
        return self._window(
            summary_col,
            _UNBOUNDED_FRAME if self.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME,
            keys,
            ["_slice"],
        )

    def combined(self, partial_col: str, carry_col: str) -> str:
        """Return SQL for the final result. ``carry_col`` is null for groups that are not split."""
        if self.frame == _UNBOUNDED_FRAME:
            return f"coalesce({carry_col}, {partial_col})"
        if self.additive:
            return f"{partial_col} + coalesce({carry_col}, 0)"
        return f"coalesce({partial_col}, {carry_col})"

    def _window(
        self,
        value: str,
        frame: str,
        partition_cols: Sequence[str],
        order: Sequence[str],
    ) -> str:
        order_by = ", ".join(
            f"{name} DESC" if self.backwards else name for name in order
        )
        over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by} {frame})"
        if self.additive:
            return f"coalesce(sum({value}) {over_clause}, 0)"
        return f"last({value}, true) {over_clause}"


def running_sum(value: str) -> WindowAggregate:
    """Sum ``value`` up to and including the current row."""
    return WindowAggregate(value, additive=True, frame=_CUMULATIVE_FRAME)


def remaining_sum(value: str) -> WindowAggregate:
    """Sum ``value`` over the rows after the current row."""
    return WindowAggregate(value, additive=True, frame=_PRECEDING_FRAME, backwards=True)


def group_sum(value: str) -> WindowAggregate:
    """Sum ``value`` over the whole group."""
    return WindowAggregate(value, additive=True, frame=_UNBOUNDED_FRAME)


def latest(value: str) -> WindowAggregate:
    """Select the last non-null value up to and including the current row."""
    return WindowAggregate(value, additive=False, frame=_CUMULATIVE_FRAME)


def previous(value: str) -> WindowAggregate:
    """Select the last non-null value before the current row. Wrap it in a struct to keep nulls."""
    return WindowAggregate(value, additive=False, frame=_PRECEDING_FRAME)


def next_non_null(value: str) -> WindowAggregate:
    """Select the first non-null value after the current row."""
    return WindowAggregate(
        value, additive=False, frame=_PRECEDING_FRAME, backwards=True
    )


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` that splits skewed groups.

    Slice boundaries are sampled from ``rows`` and also apply to any DataFrame derived from it
    that still has these columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._hash = f"xxhash64({', '.join(keys)})"
        self._position = f"struct({self._hash} AS _hash, {', '.join(order)})"
        self._is_hot: Column | None = None
        self._slice: Column | None = None
        row_count = max(rows.count(), 1)
        self._tasks = -(-row_count // settings.get_sort_rows(rows.sparkSession))
        self._find_cuts(rows, row_count)

    def scan(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add the named aggregates as columns. ``order`` must be unique within each group."""
        if self._slice is None:
            return self._within(rows, self.keys, aggregates)
        # Reuse the slice column from an earlier call so that its shuffle is reused too.
        sliced_df = (
            rows if "_slice" in rows.columns else rows.withColumn("_slice", self._slice)
        )
        slice_key = [*self.keys, "_slice"]
        summary_exprs = [
            f"{agg.summary(self.order)} AS _{name}" for name, agg in aggregates.items()
        ]
        carry_exprs = [
            f"{agg.carried(f'_{name}', self.keys)} AS _{name}"
            for name, agg in aggregates.items()
        ]
        carry_df = (
            sliced_df.filter(self._is_hot)
            .groupBy(*slice_key)
            .agg(*map(expr, summary_exprs))
            .selectExpr(*slice_key, *carry_exprs)
        )
        # Safe to broadcast: one row per slice of a hot group, so bounded by the task count.
        joined_df = join_null_safe(
            self._within(sliced_df, slice_key, aggregates),
            broadcast(carry_df),
            slice_key,
            "left",
        )
        return joined_df.selectExpr(
            *sliced_df.columns,
            *(
                f"{agg.combined(name, f'_{name}')} AS {name}"
                for name, agg in aggregates.items()
            ),
        )

    def _within(
        self,
        rows: DataFrame,
        partition_cols: list[str],
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        window_exprs = (
            f"{agg.within(partition_cols, self.order)} AS {name}"
            for name, agg in aggregates.items()
        )
        # Spark sizes tasks by compressed bytes, but rows take many times that space when sorted.
        if self._tasks > rows.sparkSession.sparkContext.defaultParallelism:
            rows = rows.repartition(self._tasks, *partition_cols)
        return rows.selectExpr("*", *window_exprs)

    def _find_cuts(self, rows: DataFrame, row_count: int) -> None:
        num_slices = _SLICES_PER_TASK * max(
            self._tasks, settings.get_shuffle_partitions(rows.sparkSession)
        )
        sample_size = min(row_count, num_slices * _SAMPLES_PER_SLICE)
        step = -(-sample_size // num_slices)
        positions_df = rows.selectExpr(f"{self._position} AS position")
        hot_groups = (
            positions_df.sample(sample_size / row_count, seed=0)
            .groupBy("position._hash")
            .agg(expr("sort_array(collect_list(position)) AS sampled"))
            .filter(f"size(sampled) > {_SLICES_PER_TASK * step}")
            .selectExpr(
                "_hash",
                f"to_json(filter(sampled, (cut, i) -> i > 0 AND i % {step} = 0))",
            )
            .collect()
        )
        if not hot_groups:
            return
        bounds = [
            bound for _, bounds_json in hot_groups for bound in json.loads(bounds_json)
        ]
        bounds_type = ArrayType(positions_df.schema["position"].dataType)
        sorted_bounds = sort_array(from_json(lit(json.dumps(bounds)), bounds_type))
        hot_hashes = ", ".join(f"{group_hash}L" for group_hash, _ in hot_groups)
        self._is_hot = expr(f"{self._hash} IN ({hot_hashes})")
        slice_index = _bisect_right(sorted_bounds, len(bounds), expr(self._position))
        self._slice = when(self._is_hot, slice_index).otherwise(0)


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    strides = lit([1 << power for power in reversed(range(size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(sorted_array, next_index) <= value, next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def with_run_numbers(
    window: SlicedWindow,
    rows: DataFrame,
    value_cols: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add ``run``, which starts at 1 in each group and increments whenever ``value_cols`` change.

    Null equals null and NaN equals NaN. Any extra ``aggregates`` are added as columns too.
    """
    current = f"struct({', '.join(value_cols)})"
    lagged_df = materialize(window.scan(rows, earlier=previous(current), **aggregates))
    change_count = running_sum(f"if(earlier <=> {current}, 0, 1)")
    return window.scan(lagged_df, run=change_count).drop("earlier")
