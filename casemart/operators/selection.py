"""Semi and anti joins that use a Bloom filter to avoid shuffling all of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import splittable_join
from casemart.operators.sieve import BloomFilter


class KeySet:
    """A set of keys for filtering rows by null-safe equality on all key columns.

    A plain join shuffles the whole table once the keys are too large to broadcast. Applying a Bloom filter
    first makes the shuffle scale with the number of matching rows. The keys are counted eagerly and read
    several times, so they should be materialised or cheap to compute. Duplicate keys are allowed.
    """

    def __init__(self, keys: DataFrame):
        self._keys, self.count = keys, keys.count()

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return self._joined(self.split(df)[0], "left_semi")

    def others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unmatched rows in two parts: Bloom filter false positives, and rows the filter rejected."""
        candidates_df, rejected_df = self.split(df)
        return self._joined(candidates_df, "left_anti"), rejected_df

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches without shuffling it."""
        if not self.count:
            return df.limit(0), df
        key_columns = self._keys.columns
        cast_keys = (
            F.col(name).try_cast(df.schema[name].dataType) for name in key_columns
        )
        bloom_filter = BloomFilter.of(
            self._keys.select(F.xxhash64(*cast_keys).alias("_key")), self.count
        )
        hashed_df = df.withColumn("_key", F.xxhash64(*key_columns))
        return bloom_filter.sift(hashed_df, "_key").drop("_key"), bloom_filter.stopped(
            hashed_df, "_key"
        ).drop("_key")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return splittable_join(
            df, self._keys, self._keys.columns, how, nulls_match=True
        )


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return KeySet(keys).matching(df)


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join_keys``."""
    false_positives_df, rejected_df = KeySet(keys).others(df)
    return rejected_df.unionByName(false_positives_df)
