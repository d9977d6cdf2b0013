"""Blocked Bloom filters (Putze, Sanders and Singler, 2007): a value sets a few bits in one block.

``BloomFilter`` is a table with one row per block, so it can exceed a single machine's memory, and
is probed with a join. ``bloom_might_contain`` uses a bounded-size filter probed without a shuffle.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import LONG, schema

_WORD_COLUMNS = ["word_0", "word_1", "word_2", "word_3"]

# 16 bits per value, with two bits set in each word, gives a false positive rate of about 0.15%.
_VALUES_PER_BLOCK = 16

# Maximum size of the filter sent to every task, in 64-bit words (16 MiB).
MAX_SHARED_WORDS = 2**21

BLOCK_SCHEMA = schema(block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))


class BloomFilter(NamedTuple):
    """A distributed Bloom filter, stored as its non-empty blocks and the total block count."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, column: str, capacity: int) -> "BloomFilter":
        """Build a filter from the column's non-null values, sized for ``capacity`` distinct values."""
        block_count = capacity // _VALUES_PER_BLOCK + 1
        blocks = (
            df.dropna(subset=[column])
            .groupBy(_block_index(column, block_count))
            .agg(
                *[
                    F.bit_or(mask).alias(word)
                    for word, mask in _bit_masks(column).items()
                ]
            )
        )
        return cls(blocks, block_count)

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add boolean ``output_col``, which is false if the value is definitely not in the filter."""
        all_bits_set = reduce(
            and_,
            [
                F.col(word).bitwiseAND(mask) == mask
                for word, mask in _bit_masks(column).items()
            ],
        )
        return (
            df.select("*", _block_index(column, self.block_count))
            .join(self.blocks, "block", "left")
            .select(
                *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
            )
        )


def bloom_might_contain(df: DataFrame, key: str) -> Column:
    """Return a predicate that is false if ``key`` is null or definitely not a key of ``df``.

    The predicate can be applied to any DataFrame. Its false positive rate is about 0.5% for up to
    eight million keys and increases beyond that.
    """
    hash_expr = f"xxhash64({key})"
    word = F.col("word")
    bit_positions = (
        f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (40, 46, 52, 58)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    num_words = min(
        df.count() * len(_WORD_COLUMNS) // _VALUES_PER_BLOCK + 1, MAX_SHARED_WORDS
    )
    word_index = F.expr(f"pmod({hash_expr}, {num_words})").alias("slot")
    words = (
        df.select(word_index, mask.alias("word"))
        .union(df.sparkSession.range(num_words, numPartitions=1).select("id", F.lit(0)))
        .groupBy("slot")
        .agg(F.bit_or(word).alias("word"))
        .agg(F.sort_array(F.collect_list(F.struct("slot", word)))["word"])
    )
    return F.expr(key).isNotNull() & (
        words.scalar()[word_index].bitwiseAND(mask) == mask
    )


def _block_index(column: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(block_count)).alias("block")


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a two-bit mask per word, with each bit position taken from six bits of a second hash."""

    def bit_expr(index: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64({column}, 1), {6 * index}) & 63))"
        )

    return {
        word: F.expr(f"{bit_expr(2 * i)} | {bit_expr(2 * i + 1)}")
        for i, word in enumerate(_WORD_COLUMNS)
    }
