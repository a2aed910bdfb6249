"""Global ordering of the shingles in each set by frequency across all sets, rarest first.

Exploding to one row per shingle would shuffle several times the corpus size. Instead, sets are
partitioned into blocks of bounded size. Each block sends its packed distinct shingles and counts to
their hash buckets and receives one frequency byte per shingle. A shingle present in every set costs
one entry per block. Within a bucket, shingles are keyed by another 32 hash bits. A collision can
only overestimate a frequency, equally for all sets, so the order stays consistent and the join
stays exact.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from airshed.llm import arrays
from airshed.runtime import settings

_BLOCK_SHINGLES = 1 << 19
_MAX_EXACT_FREQUENCY = 128


def order_shared(
    shingle_sets: DataFrame, total_shingles: int, threshold: Fraction
) -> DataFrame:
    """Keep only ``shingles`` shared with another set, sorted by ascending ``rarity`` level.

    ``shingle_sets`` has ``digest``, ``id``, the full ``size``, sorted ``shingles`` and a ``place``
    hash that differs even between duplicate rows. A set is pruned if its unshared shingles alone
    put its similarity to every other set below ``threshold``.
    """
    n_partitions = max(
        -(-total_shingles // _BLOCK_SHINGLES),
        settings.get_shuffle_partitions(shingle_sets.sparkSession),
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        keys = np.sort(
            _to_bucketed_keys(arrays.flatten_lists(block["shingles"])[0], n_partitions)
        )
        runs = arrays.run_offsets(keys)
        keys, counts = keys[runs[:-1]], np.diff(runs)
        bucket_offsets = arrays.run_offsets(keys >> 32)
        return pa.table(
            {
                "bucket": keys[bucket_offsets[:-1]] >> 32,
                "asker": np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
                "keys": arrays.to_binary_array(
                    keys.astype(np.uint32), 4 * bucket_offsets
                ),
                "counts": arrays.to_binary_array(
                    counts.astype(np.uint32), 4 * bucket_offsets
                ),
            }
        )

    def prune_and_sort(block: pa.Table, block_frequencies: pa.Table) -> pa.Table:
        shingles, offsets = arrays.flatten_lists(block["shingles"])
        levels, _ = arrays.flatten_bytes(
            block_frequencies.sort_by("bucket")["rarity"].combine_chunks()
        )
        levels = levels[
            np.unique(_to_bucketed_keys(shingles, n_partitions), return_inverse=True)[1]
        ]
        sizes = block["size"].to_numpy()
        row_indices = arrays.offsets_to_row_indices(offsets)
        max_overlap = sizes - arrays.row_sums(levels == 1, offsets)
        is_candidate = (
            threshold.denominator * max_overlap >= threshold.numerator * sizes
        )
        shared_idx = np.flatnonzero(is_candidate[row_indices] & (levels > 1))
        shared_idx = shared_idx[
            np.argsort(row_indices[shared_idx] << 8 | levels[shared_idx], kind="stable")
        ]
        offsets = arrays.lengths_to_offsets(
            np.bincount(row_indices[shared_idx], minlength=len(sizes))[is_candidate]
        )
        return (
            block.select(["digest", "id", "size"])
            .filter(is_candidate)
            .append_column(
                "shingles", arrays.to_list_array(shingles[shared_idx], offsets)
            )
            .append_column(
                "rarity", arrays.to_binary_array(levels[shared_idx], offsets)
            )
        )

    block = pmod("place", lit(n_partitions)).alias("block")
    blocks = shingle_sets.select("digest", "id", "size", "shingles", block).groupBy(
        "block"
    )
    partial_counts = blocks.applyInArrow(
        count_shingles, "bucket long, asker long, keys binary, counts binary"
    )
    buckets = partial_counts.groupBy("bucket")
    frequencies = buckets.applyInArrow(
        _lookup_frequencies, "bucket long, asker long, rarity binary"
    )
    return blocks.cogroup(frequencies.groupBy("asker")).applyInArrow(
        prune_and_sort,
        "digest string, id long, size long, shingles array<long>, rarity binary",
    )


def _to_bucketed_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF


def _lookup_frequencies(partial_counts: pa.Table) -> pa.Table:
    """Return each shingle's total frequency as one byte: exact when small, otherwise log-scaled."""
    keys, offsets = arrays.flatten_bytes(partial_counts["keys"].combine_chunks())
    counts, _ = arrays.flatten_bytes(partial_counts["counts"].combine_chunks())
    _, inverse = np.unique(keys.view(np.uint32), return_inverse=True)
    totals = np.bincount(inverse, counts.view(np.uint32))
    log_excess = 4 * np.log2(np.maximum(totals / _MAX_EXACT_FREQUENCY, 1))
    levels = np.minimum(
        np.minimum(totals, _MAX_EXACT_FREQUENCY) + log_excess, 255
    ).astype(np.uint8)
    rarity = arrays.to_binary_array(levels[inverse], offsets // 4)
    return partial_counts.select(["bucket", "asker"]).append_column("rarity", rarity)
