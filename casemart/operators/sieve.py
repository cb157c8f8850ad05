"""Pre-filter a large table before a join, using a Bloom filter of the other side's keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cap the filter at this many 64-bit words (32 MB), regardless of the number of keys.
_MAX_WORDS = 1 << 22
# These settings give a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5
_PAGE_BITS = 12


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a bit array in a single-row DataFrame.

    Spark's runtime filters apply only to joins it considers selective, and not to a side that is
    aggregated first. This filter is applied where rows are read, so rejected rows are never shuffled.
    The false positive rate rises beyond about 17 million keys. Always follow it with an exact join or check.
    """

    bits: DataFrame
    words: int

    @classmethod
    def of(cls, keys_df: DataFrame, num_keys: int) -> BloomFilter:
        """Build a filter from a single column with about ``num_keys`` distinct values."""
        num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
        masks_df = keys_df.select(
            *_get_word_and_mask(F.col(keys_df.columns[0]), num_words)
        )
        zeros_df = keys_df.sparkSession.range(
            0, num_words, 1, (num_words >> 18) + 1
        ).select("id", F.lit(0).cast("long"))
        words_df = (
            masks_df.union(zeros_df)
            .toDF("word", "mask")
            .groupBy("word")
            .agg(F.bit_or("mask").alias("mask"))
        )
        pages_df = words_df.groupBy(F.shiftright("word", _PAGE_BITS).alias("page")).agg(
            _collect_ordered("word", "mask")
        )
        return cls(
            pages_df.agg(F.flatten(_collect_ordered("page", "mask")).alias("_sieve")),
            num_words,
        )

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter. Its type must match that of the filter's keys."""
        return self._tested(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter, the complement of ``sift``."""
        return self._tested(df, key, "left_anti")

    def _tested(self, df: DataFrame, key: str, how: str) -> DataFrame:
        word_index, mask = _get_word_and_mask(F.col(key), self.words)
        missing_bits = F.bitwise_not(
            F.get("_sieve", word_index.cast("int"))
        ).bitwiseAND(mask)
        return df.join(F.broadcast(self.bits), missing_bits == 0, how)


def _get_word_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. All its bits share one word, so a lookup reads memory once."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return F.shiftrightunsigned(key_hash, 32) % num_words, mask


def _collect_ordered(order_column: str, value_column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_column, value_column)))[
        value_column
    ].alias(value_column)
