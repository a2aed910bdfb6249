"""A blocked Bloom filter stored as a table (Putze, Sanders and Singler, 2007).

Each key sets eight bits within one 256-bit block, and each block is a row. The filter is built
with an aggregation and probed with a join, filters of the same size merge by union, and the whole
filter never has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

WORDS = ("word_0", "word_1", "word_2", "word_3")

# This load (two bytes per key) gives a false positive rate of about 1 in 700.
KEYS_PER_BLOCK = 16


def _block_index(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {num_blocks}L) AS block"


def _bit_mask(key: str, word_index: int) -> str:
    bits = (
        f"int(shiftright(xxhash64(1, {key}), {6 * i}) & 63)"
        for i in (2 * word_index, 2 * word_index + 1)
    )
    return f"({' | '.join(f'shiftleft(1L, {bit})' for bit in bits)})"


def with_bloom_bits(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Add the ``block`` index and the ``WORDS`` bit masks for each row's key."""
    masks = (f"{_bit_mask(key, i)} AS {word}" for i, word in enumerate(WORDS))
    return df.selectExpr("*", _block_index(key, num_blocks), *masks)


def merge(filters_df: DataFrame) -> DataFrame:
    """Merge filters into one row per block with a bitwise OR."""
    return filters_df.groupBy("block").agg(
        *(expr(f"bit_or({word}) AS {word}") for word in WORDS)
    )


def probe(
    df: DataFrame, key: str, filter_df: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    """Add a flag that is false only if the row's key is definitely not in the merged filter."""
    all_bits_set = " AND ".join(
        f"({_bit_mask(key, i)} & ~{word}) = 0" for i, word in enumerate(WORDS)
    )
    return (
        df.selectExpr("*", _block_index(key, num_blocks))
        .join(filter_df.select("block", *WORDS), "block", "left")
        .selectExpr(*df.columns, f"coalesce({all_bits_set}, false) AS {output_col}")
    )
