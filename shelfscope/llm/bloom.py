"""Blocked Bloom filters, built and probed using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from shelfscope.operators.reshape import with_pushdown_barrier
from shelfscope.workspace import materialize

# Maximum size of a broadcast filter, in 64-bit words. Above roughly ten million keys the filter
# saturates and false positives increase, but the exact check downstream keeps results correct.
MAX_FILTER_WORDS = 2**21
# Each key maps to one word and sets one bit in each of its four 16-bit lanes.
_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes, with ``words`` giving its size in 64-bit words.

    ``table`` is sparse: it holds the ``word`` index and ``bits`` of non-zero words only.
    """

    table: DataFrame
    words: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, words: int = MAX_FILTER_WORDS
    ) -> BloomFilter:
        """Build a filter containing the hash ``key`` of every row."""
        return cls._folded(_compute_probes(df, key, words), words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MAX_FILTER_WORDS
    ) -> BloomFilter:
        """Build a filter that matches every duplicate ``key`` and about 1% of unique keys.

        All keys are first inserted into a distributed filter with at least one word per row. A
        duplicate sets no new bits, so a word with at least ``_PROBES`` fewer bits than its key
        count implies may contain one. Only those words are merged into the result.
        """
        words = 1 << df.count().bit_length()
        by_word = _compute_probes(df, key, words).groupBy("word")
        word_stats = by_word.agg(bit_or("bits").alias("bits"), count("*").alias("keys"))
        candidates = word_stats.filter(bit_count("bits") <= _PROBES * (col("keys") - 1))
        return cls._folded(candidates, min(words, 1 << max_words.bit_length() - 1))

    @classmethod
    def _folded(cls, entries: DataFrame, words: int) -> BloomFilter:
        by_word = entries.groupBy((col("word") % words).alias("word"))
        return cls(materialize(by_word.agg(bit_or("bits").alias("bits"))), words)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by ``key`` into definite non-matches and candidates, without a shuffle."""
        key_hash = col("_hash")
        filter_df = broadcast(self.table.toDF("_word", "_bits"))
        probed = with_pushdown_barrier(df, {"_hash": key}).join(
            filter_df, _word(key_hash, self.words) == col("_word"), "left"
        )
        might_contain = (
            col("_bits").bitwiseAND(_bits(key_hash)).eqNullSafe(_bits(key_hash))
        )
        unmatched, candidates = (
            probed.filter(condition).select(df.columns)
            for condition in (~might_contain, might_contain)
        )
        return unmatched, candidates


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a table matching few of its rows, shuffling only candidate matches."""
    lookup_df = materialize(lookup_df)
    unmatched, candidates = BloomFilter.of(lookup_df, xxhash64(join_key)).split(
        df, xxhash64(join_key)
    )
    joined = candidates.join(lookup_df, join_key, how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def _compute_probes(df: DataFrame, key: Column, words: int) -> DataFrame:
    key_hash = col("hash")
    probe_columns = _word(key_hash, words).alias("word"), _bits(key_hash).alias("bits")
    return df.select(key.alias("hash")).select(*probe_columns)


def _word(key_hash: Column, words: int) -> Column:
    return shiftrightunsigned(key_hash, 4 * _PROBES) % words


def _bits(key_hash: Column) -> Column:
    positions = [
        shiftright(key_hash, 4 * i).bitwiseAND(15) + 16 * i for i in range(_PROBES)
    ]
    one = lit(1).cast("long")
    masks = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
