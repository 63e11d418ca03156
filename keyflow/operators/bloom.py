"""A Bloom filter kept as a table of blocks, one row for each.

A key belongs to one block of 256 bits and sets up to eight of them, two in each
64-bit word. Adding keys is one aggregate and a test is one join, with one row for
each key. A key whose bits are all set may have been added (false positives are
possible, false negatives are not). Stored as rows, a filter is spread over any
number of tasks, so it is not limited by one machine's memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = ("w0", "w1", "w2", "w3")
#: Keys don't spread evenly over blocks; this many more bits than a plain filter has make up for it.
BLOCK_COST = 1.5


@dataclass(frozen=True)
class BloomSpec:
    blocks: int

    @staticmethod
    def for_items(expected_items: int, false_positive_rate: float) -> "BloomSpec":
        bits = -expected_items * math.log(false_positive_rate) / math.log(2) ** 2
        return BloomSpec(max(1, math.ceil(BLOCK_COST * bits / 256)))


def _marks(key: str, spec: BloomSpec) -> list[Column]:
    """The block of a key and the bits it sets in each of the block's words."""
    places = F.xxhash64(F.col(key), F.lit(1))

    def bit(i: int) -> Column:
        place = F.shiftrightunsigned(places, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    words = [bit(2 * i).bitwiseOR(bit(2 * i + 1)).alias(w) for i, w in enumerate(WORDS)]
    return [F.pmod(F.xxhash64(key), F.lit(spec.blocks)).alias("block"), *words]


def bloom_blocks(df: DataFrame, key: str, spec: BloomSpec) -> DataFrame:
    """The filter that holds the keys of ``df``: ``block, w0, w1, w2, w3``."""
    return df.select(*_marks(key, spec)).groupBy("block").agg(*[F.bit_or(w).alias(w) for w in WORDS])


def not_seen(df: DataFrame, key: str, filters: DataFrame, spec: BloomSpec) -> DataFrame:
    """Rows whose key is in none of the filters of this ``spec``; ``filters`` may be several of them, one below the other."""
    marked = df.select(F.struct(*df.columns).alias("row"), *_marks(key, spec)).alias("m")
    blocks = filters.select("block", *WORDS).alias("f")
    held = F.col("m.block") == F.col("f.block")
    for w in WORDS:
        held = held & (F.col(f"f.{w}").bitwiseAND(F.col(f"m.{w}")) == F.col(f"m.{w}"))
    return marked.join(blocks, held, "left_anti").select("row.*")
