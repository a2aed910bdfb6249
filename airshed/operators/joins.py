"""Equi-joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Assumes narrow rows, such as a load id and a number, giving a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def can_broadcast(size: int) -> bool:
    """Return whether ``size`` narrow rows are within the broadcast limit."""
    return size <= MAX_BROADCAST_ROWS


def with_hash_join_hint(rows: DataFrame, size: int) -> DataFrame:
    """Hint that ``rows`` (at most ``size`` narrow rows) should be the build side of a hash join.

    The other side is never sorted, and is shuffled only if ``rows`` is too large to broadcast.
    """
    return rows.hint("broadcast" if can_broadcast(size) else "shuffle_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), expr(join_condition), how
    )
    return joined_df.drop(*right_keys.values())


def join_group_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary, tolerating skewed groups.

    A plain join would reuse the aggregation's shuffle, but adaptive query execution only splits a
    skewed key if both sides are shuffled for the join itself. Null-safe keys hash differently,
    which forces that shuffle and exposes the summary's actual size, so it is broadcast if small.
    """
    return join_null_safe(rows, summary_df, keys, how)
