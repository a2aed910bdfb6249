"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task's memory. Here values are
counted before the shuffle and ranked by a sliced running sum, after which a quantile is an
ordinary aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.operators.slicing import SlicedWindow, group_sum, running_sum


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: str
) -> DataFrame:
    """Return each group's distinct values with ``copies``, ``last_rank`` and ``group_size``.

    ``value_col`` must not contain nulls. ``extra_aggs`` are computed per distinct value.
    """
    counts_df = df.groupBy(*keys, value_col).agg(
        *map(expr, ("count(*) AS copies", *extra_aggs))
    )
    return SlicedWindow(df, keys, [value_col]).scan(
        counts_df, last_rank=running_sum("copies"), group_size=group_sum("copies")
    )


def _value_at_rank(value_col: str, rank_expr: str) -> str:
    return f"min({value_col}) FILTER (WHERE last_rank >= {rank_expr})"


def percentile(value_col: str, percent: int) -> str:
    """Return a SQL aggregate that selects the ranked value at ``ceiling(percent * n / 100)``."""
    return _value_at_rank(value_col, f"({percent} * group_size + 99) div 100")


def median(value_col: str) -> str:
    """Return a SQL aggregate for the middle ranked value, or the mean of the middle two."""
    lower = _value_at_rank(value_col, "(group_size + 1) div 2")
    upper = _value_at_rank(value_col, "group_size div 2 + 1")
    return f"({lower} / 2 + {upper} / 2)"
