"""SimHash fingerprints (Charikar, 2002) and a Hamming distance join, using only built-in Spark functions.

A fingerprint consists of four 32-bit blocks. Two fingerprints within ``HAMMING_RADIUS`` have a block that differs
in at most five bits (Norouzi et al., 2012). Each block is indexed under 62 masks that keep half of its bits,
chosen so that any five bits are all cleared by at least one mask (Pagh, 2016). Such fingerprints therefore always
share a join key, while two unrelated ones collide with a probability of about 1 in 260.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import broadcast_if_few, splittable_join
from casemart.operators.sieve import BloomFilter
from casemart.storage.workspace import ScratchSpace

_BLOCKS, _BLOCK_BITS = 4, 32
HAMMING_RADIUS = 6 * _BLOCKS - 1
# Most pairs slightly beyond the radius also share a join key. They are kept up to this distance.
_MAX_HAMMING_DISTANCE = 38
# The affine hyperplanes of GF(2)^5, whose points are the bit positions. Any five points lie in one hyperplane.
_MASKS = [
    sum(
        1 << bit
        for bit in range(_BLOCK_BITS)
        if (bit & normal).bit_count() % 2 == parity
    )
    for normal in range(1, _BLOCK_BITS)
    for parity in (0, 1)
]
# One integer accumulates the weighted votes for four bits in 16-bit lanes. Weights are scaled to avoid overflow.
_LANES = 0x0001_0001_0001_0001
_MOST_VOTES = 0x3FFF


def fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each row's SimHash ``fingerprint`` from its length-weighted ``shingles``. ``keys`` must be unique per row."""
    with_scale = df.selectExpr(
        *keys, "shingles", f"{_MOST_VOTES} / length(array_join(shingles, '')) AS scale"
    )
    weighted_hashes = with_scale.selectExpr(
        *keys, "scale", "explode_outer(shingles) AS shingle"
    ).selectExpr(
        *keys,
        "floor(length(shingle) * scale) AS weight",
        "xxhash64(shingle) AS low",
        "xxhash64(1, shingle) AS high",
    )

    def build_majority_sql(half: str) -> str:
        """Build SQL for a weighted bitwise majority. Each lane is biased so that bit 14 is set on a majority."""
        bias = f"({_MOST_VOTES} - sum(weight) DIV 2) * {_LANES}"
        lane_sums = (
            f"sum((shiftright({half}, {n}) & {_LANES}) * weight) + {bias}"
            for n in range(16)
        )
        return " | ".join(
            f"shiftleft(shiftright({lane_sum}, 14) & {_LANES}, {n})"
            for n, lane_sum in enumerate(lane_sums)
        )

    halves = weighted_hashes.groupBy(*keys).agg(
        *(F.expr(build_majority_sql(half)).alias(half) for half in ("low", "high"))
    )
    blocks = (
        f"shiftright({half}, {shift}) & {2**_BLOCK_BITS - 1}"
        for half in ("low", "high")
        for shift in (0, 32)
    )
    return halves.selectExpr(*keys, f"array({', '.join(blocks)}) AS fingerprint")


def find_similar_pairs(
    probes: DataFrame, indexed: DataFrame, blocking_key: str, scratch: ScratchSpace
) -> DataFrame:
    """Return distinct pairs of rows from two DataFrames with the same ``blocking_key`` and similar fingerprints.

    The result has the remaining columns of both inputs. It includes every pair within ``HAMMING_RADIUS``
    and most pairs slightly beyond it.
    """
    index = scratch.materialize(
        _with_join_keys(indexed, blocking_key).withColumnRenamed(
            "fingerprint", "theirs"
        ),
        "index",
    )
    filtered_probes = BloomFilter.of(index.select("key"), index.count()).sift(
        _with_join_keys(probes, blocking_key), "key"
    )
    distance = " + ".join(
        f"bit_count(fingerprint[{block}] ^ theirs[{block}])" for block in range(_BLOCKS)
    )
    pairs = splittable_join(filtered_probes, broadcast_if_few(index), "key").where(
        f"{distance} <= {_MAX_HAMMING_DISTANCE}"
    )
    return pairs.drop("key", "fingerprint", "theirs").distinct()


def _with_join_keys(df: DataFrame, blocking_key: str) -> DataFrame:
    blocks = df.select("*", F.posexplode_outer("fingerprint").alias("block", "bits"))
    masked = blocks.withColumn(
        "mask", F.expr(f"explode(array({', '.join(f'{mask}L' for mask in _MASKS)}))")
    )
    return masked.selectExpr(
        *df.drop(blocking_key).columns,
        f"xxhash64({blocking_key}, block, mask, bits & mask) AS key",
    )
