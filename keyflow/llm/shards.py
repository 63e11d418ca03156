"""Shards of equal size by histogram sort.

Rows are ordered by the hash of their text, then of their key. The bytes below
candidate boundaries are counted exactly in all partitions at once, and the
candidates around each shard's ideal end are refined until one lies within
tolerance. Only then do rows move, once. Copies of a text stay together unless
the ideal end lies inside a group too large for the tolerance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import free_name
from keyflow.session import materialize

#: Bits by which every pass refines the candidates.
STEP = 8
#: Rows and bytes numbered in one task at most, about.
PIECE_ROWS = 500_000
PIECE_BYTES = 128 << 20
LEAST, BITS = -(1 << 63), 64


def refine(keys: DataFrame, column: str, wanted: dict[int, float], tolerance: float) -> dict[int, tuple[int, float, float, bool]]:
    """For each wanted number of bytes, a value of ``column`` with about so many bytes below it.

    Each pass counts the bytes of the cells that hold a wanted position, cut
    into 2^STEP parts, and brings at most that many numbers per position to the
    driver. Returns (value, bytes below it, bytes at it, whether it is final):
    a position inside one value with several rows is left to the next column.
    """
    inside, done = {k: (0, 0.0) for k in wanted}, {}  # prefix of the cell that holds the position, bytes below the cell
    for bits in range(STEP, BITS + 1, STEP):
        prefix = lambda b: F.shiftright(column, BITS - b)
        rows = keys if bits == STEP else keys.where(prefix(bits - STEP).isin([p for p, _ in inside.values()]))
        cells = sorted(rows.groupBy(prefix(bits).alias("cell")).agg(F.sum("size"), F.count("*")).collect())
        for k, (parent, below) in list(inside.items()):
            for cell, size, count in cells:
                if bits > STEP and cell >> STEP != parent:
                    continue
                if below + size < wanted[k]:
                    below += size
                    continue
                start, width = cell << (BITS - bits), 1 << (BITS - bits)
                near = min((abs(wanted[k] - below), start, below), (abs(below + size - wanted[k]), start + width, below + size))
                if near[0] <= tolerance or count == 1:
                    done[k] = (near[1], near[2], 0.0, True)
                elif bits == BITS:
                    done[k] = (start, below, size, False)
                break
            else:
                cell = None
                done[k] = (-LEAST, below, 0.0, True)
            inside[k] = (cell, below)
        inside = {k: v for k, v in inside.items() if k not in done}
        if not inside:
            break
    return done


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Boundaries between shards as (text hash, key hash); a row at or above a boundary belongs behind it."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = {k: total * k / shards for k in range(1, shards)}
    if not total:
        return []
    margin = tolerance * total / shards / 2
    found = refine(keys, "text_hash", wanted, margin)
    out = {k: (value, LEAST) for k, (value, _, _, final) in found.items() if final}
    groups: dict[int, dict[int, float]] = {}
    for k, (value, below, _, final) in found.items():
        if not final:
            groups.setdefault(value, {})[k] = wanted[k] - below
    for value, rest in groups.items():
        within = refine(keys.where(F.col("text_hash") == value), "key_hash", rest, margin)
        for k, (cut, below, size, _) in within.items():
            out[k] = (value, cut + (rest[k] - below > size / 2 and size > 0))
    return sorted(out.values())


def at_or_above(splitter: tuple[int, int]) -> Column:
    text_hash, key_hash = splitter
    if text_hash >= -LEAST:
        return F.lit(False)
    above = F.col("text_hash") > text_hash
    if key_hash >= -LEAST:
        return above
    return above | ((F.col("text_hash") == text_hash) & (F.col("key_hash") >= key_hash))


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", tolerance: float = 0.01) -> DataFrame:
    """Deal rows to ``shards`` shards of nearly equal size and number them within each.

    Adds ``size`` (UTF-8 bytes of the text, none for null, plus 8 for the key),
    ``shard`` from 0 and ``slot`` (from 0 without gaps). Shards differ from the
    mean by ``tolerance`` at most, or by one row where rows are larger than
    that. Rows that agree in text and key can't be told apart and stay together.
    """
    names = [free_name(docs, n) for n in ("size", "shard", "slot")]
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(key).alias("key_hash"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
    )
    keys = materialize(keyed.drop("row"))
    splitters = find_splitters(keys, shards, tolerance)
    shard = reduce(Column.__add__, (at_or_above(s).cast("int") for s in splitters), F.lit(0))
    rows, size = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    pieces = max(rows // PIECE_ROWS, size // PIECE_BYTES) // shards + 1
    piece = F.pmod("key_hash", F.lit(pieces))
    counts = keys.groupBy(shard.alias("shard"), piece.alias("piece")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("piece")
    offsets = counts.select("shard", "piece", (F.sum("n").over(before) - F.col("n")).alias("offset"))
    order = Window.partitionBy("shard", "piece").orderBy("text_hash", "key_hash")
    dealt = keyed.select("*", shard.alias("shard"), piece.alias("piece")).withColumn("place", F.row_number().over(order) - 1)
    return dealt.join(offsets, ["shard", "piece"]).select(
        "row.*", F.col("size").alias(names[0]), F.col("shard").alias(names[1]), (F.col("offset") + F.col("place")).alias(names[2])
    )
