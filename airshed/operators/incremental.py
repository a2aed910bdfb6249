"""Insert-if-absent operators: deduplicate, drop existing rows and assign surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from airshed.operators.joins import join_null_safe
from airshed.runtime.scratch import ScratchDir

# Hashes are eight bytes each, so the broadcast hash table is at most a few tens of megabytes.
MAX_BROADCAST_HASHES = 2_000_000


def deduplicate_keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``.

    Partial aggregation deduplicates before the shuffle, so a key may have any number of duplicates.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    first_row_expr = (
        f"min_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _first"
    )
    return rows.groupBy(*keys).agg(expr(first_row_expr)).selectExpr(*keys, "_first.*")


def anti_join_null_safe(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``. Nulls match, so reruns are idempotent."""
    return join_null_safe(rows, existing_df.selectExpr(*keys), keys, "left_anti")


def can_prefilter(value_count: int) -> bool:
    """Return whether ``value_count`` is small enough for ``prefilter_by_values`` to filter."""
    return value_count <= MAX_BROADCAST_HASHES


def prefilter_by_values(
    df: DataFrame, values_df: DataFrame, value_count: int
) -> DataFrame:
    """Prefilter ``df`` before a join, keeping at least the rows that match ``values_df``.

    ``values_df`` has one column of ``df`` and at most ``value_count`` rows. For a small batch, the
    value hashes are broadcast so that a large table is filtered during the scan, without a
    shuffle. Otherwise ``df`` is returned unchanged for a regular join.
    """
    if not can_prefilter(value_count):
        return df
    (column,) = values_df.columns
    hashes = broadcast(values_df.selectExpr(f"xxhash64({column}) AS _hash"))
    return df.join(hashes, expr(f"xxhash64({column}) = _hash"), "left_semi")


def select_with_digest(rows: DataFrame, key_expr: str, *columns: str) -> DataFrame:
    """Select ``columns`` and a 16-byte ``_digest`` of the string expression ``key_expr``."""
    # The generator blocks anti-join pushdown, which would shuffle the string instead of its digest.
    return rows.selectExpr(*columns, f"explode(array({_digest(key_expr)})) AS _digest")


def find_new_row_markers(
    rows: DataFrame, existing_df: DataFrame, key_expr: str, order: Sequence[str]
) -> DataFrame:
    """Return a marker for the first row, by ``order``, of each key that is not in ``existing_df``.

    Only the digests of ``key_expr`` and the ``order`` columns are shuffled. Use
    ``select_marked_rows`` to resolve the markers to full rows.
    """
    new_df = select_with_digest(rows, key_expr, *order).join(
        select_with_digest(existing_df, key_expr), "_digest", "left_anti"
    )
    return deduplicate_keep_first(new_df, ["_digest"], order).selectExpr(
        *order, "hash(_digest) AS _mark"
    )


def select_marked_rows(
    rows: DataFrame,
    markers: DataFrame,
    key_expr: str,
    order: Sequence[str],
    fingerprint_col: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Select the row identified by each marker from ``find_new_row_markers``.

    Each marker is sorted directly before its row, using the range partitioning that
    ``with_surrogate_keys`` needs for the same ``order``, so selection and key assignment share one
    shuffle. A marker's hash only distinguishes rows that tie on ``order``. Hex digests in
    ``fingerprint_col`` are shuffled as binary.
    """
    markers, metrics = scratch.measure(
        markers.sortWithinPartitions(*order), size="count(*)"
    )
    candidates = prefilter_by_values(rows, markers.select(order[-1]), metrics["size"])
    window_spec = (
        f"PARTITION BY {', '.join(order)} ORDER BY nvl(_mark, _own), _own NULLS FIRST"
    )
    binary_expr = rf"if({fingerprint_col} RLIKE r'^[0-9a-f]{{32}}\z', unhex({fingerprint_col}), NULL)"
    return (
        candidates.selectExpr(
            "*", f"hash({_digest(key_expr)}) AS _own", f"{binary_expr} AS _bytes"
        )
        .withColumn(
            fingerprint_col, expr(f"if(_bytes IS NULL, {fingerprint_col}, NULL)")
        )
        .unionByName(markers, allowMissingColumns=True)
        .repartitionByRange(*order)
        .selectExpr("*", f"_own = lag(_mark) OVER ({window_spec}) AS _marked")
        .filter("_marked")
        .withColumn(
            fingerprint_col, expr(f"nvl({fingerprint_col}, lower(hex(_bytes)))")
        )
        .select(*rows.columns)
    )


def _digest(key_expr: str) -> str:
    return f"unhex(md5({key_expr}))"


def with_surrogate_keys(
    rows: DataFrame, name: str, after: int, order: Sequence[str]
) -> DataFrame:
    """Add surrogate keys above ``after`` that increase with ``order``, which must be a unique key.

    Rows are range-partitioned and each task assigns keys from a reserved block, so no task sees
    all rows and a retried task assigns the same keys. Keys have gaps between blocks.
    """
    surrogate_key_expr = f"monotonically_increasing_id() + {after + 1}L AS {name}"
    return rows.orderBy(*order).selectExpr(surrogate_key_expr, "*")
