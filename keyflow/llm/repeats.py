"""Passages that repeat an earlier document, found by ranking text positions at growing lengths.

Every string of ``length`` bytes holds an anchor: a place whose hash is the least
of those around it, so equal strings have equal anchors. The strings that start
within a short range before an anchor share a core, and lie in a common hull.
Spark sorts the positions by core and hull. A range whose core is unique can't
repeat anything and is dropped; one whose hull begins in an earlier document
repeats it as a whole. What is left is split into smaller ranges with longer
cores and sorted again, until the core is the string itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import materialize_and_free

#: Widths of the ranges of starts as shares of the length, from the range before an anchor down to one start.
WIDTHS = (0.66, 0.34, 0.18, 0)
#: The first ranges are by far the most; they are sorted in so many parts, one after the other, to take less disk.
PARTS = 2
#: A position below this and a digest of the text's own fit one number.
MOST_BYTES = 1 << 39
#: Zeros around a text, so that hulls at its ends can be read alike.
LIMB = 8
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))

RANGES = "doc bigint, at bigint, core bigint, hull bigint"
NO_DOC = (1 << 63) - 1


def widths(length: int) -> list[int]:
    """Sizes of the ranges for strings of ``length`` bytes; their cores hold at least 8 bytes."""
    return sorted({max(1, min(length - 15, round(length * w))) for w in WIDTHS}, reverse=True)


class Text:
    """One text's bytes, padded, with the 8-byte word that starts at every byte."""

    def __init__(self, data: bytes, length: int):
        self.n, self.length, self.pad = len(data), length, 2 * length
        edge = bytes(self.pad)
        self.words = np.ndarray((self.n + 2 * self.pad - LIMB + 1,), "<u8", edge + data + edge, 0, (1,))

    def digests(self, starts: np.ndarray, size: int, seed: np.ndarray | int = 0) -> np.ndarray:
        """A 64-bit digest of the ``size`` bytes at each start."""
        at = starts + self.pad
        out = np.full(len(at), size, np.uint64) + np.asarray(seed).astype(np.uint64) * MIX[1]
        for step in [*range(0, size - LIMB, LIMB), size - LIMB]:
            out = (out ^ self.words[at + step]) * MIX[0]
            out ^= out >> np.uint64(29)
        out *= MIX[1]
        return (out ^ (out >> np.uint64(32))).view(np.int64)

    def anchors(self, width: int) -> np.ndarray:
        """Places whose hash is the least of some ``width`` neighbouring ones within one string."""
        words = self.words[self.pad : self.pad + self.n - self.length + width]
        mixed = (((words ^ (words >> np.uint64(31))) * MIX[0]) >> np.uint64(32)).astype(np.uint32)
        least = sliding(mixed, width, np.minimum)
        none = np.zeros(width - 1, np.uint32)
        return np.flatnonzero(sliding(np.concatenate([none, least, none]), width, np.maximum) == mixed)

    def ranges(self, starts: np.ndarray, width: int, part: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ranges of ``width`` starts that hold a whole string, with the digests of their cores and hulls.

        ``part`` leaves only the cores of that part; equal cores are in the same one.
        """
        starts = starts[(starts + width > 0) & (starts <= self.n - self.length)]
        core = self.digests(starts + width - 1, self.length - width + 1, 1)
        if part is not None:
            own = core % PARTS == part
            starts, core = starts[own], core[own]
        cut = np.maximum(0, -starts) * 4 * self.length + np.maximum(0, starts + width - 1 + self.length - self.n)
        return starts, core, self.digests(starts, self.length + width - 1, cut)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = best(values[:-step], values[step:]), done + step
    return values


def first_ranges(length: int, width: int, part: int):
    """Ranges before the anchors of every text, those of one part."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = ((row.doc, row.tag, Text(row.text, length)) for row in frame.itertuples() if len(row.text) >= length)
            yield from in_frames(((doc, tag, text, text.anchors(width) - width + 1) for doc, tag, text in texts), width, part)

    return run


def split_ranges(length: int, wide: int, width: int):
    """The ranges of ``width`` starts that make up the wider ones still open."""
    steps = np.unique(np.minimum(np.arange(0, wide, width), wide - width))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield from in_frames(
                ((row.doc, row.tag, Text(row.text, length), np.unique(np.add.outer(np.asarray(row.starts), steps))) for row in part.itertuples()), width
            )

    return run


def in_frames(items, width: int, part: int | None = None, most: int = 1 << 18) -> Iterator[pd.DataFrame]:
    """Frames of about ``most`` ranges."""
    out, rows = [], 0
    for doc, tag, text, starts in items:
        starts, core, hull = text.ranges(starts, width, part)
        out.append((np.full(len(starts), doc), packed(tag, starts, text.length), core, hull))
        rows += len(starts)
        if rows >= most:
            yield framed(out)
            out, rows = [], 0
    if out:
        yield framed(out)


def framed(out: list) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(column) for name, column in zip(("doc", "at", "core", "hull"), zip(*out))})


def packed(tag: int, starts: np.ndarray, length: int) -> np.ndarray:
    """A start, which may lie before the text, and the text's own digest in one number."""
    return tag * MOST_BYTES + starts + length


def judged(ranges: DataFrame) -> DataFrame:
    """Ranges that repeat an earlier document as a whole (``repeated``), and those that may do so in part."""
    by_core, by_hull = Window.partitionBy("core"), Window.partitionBy("core", "hull")
    seen = ranges.repartition("core").withColumn("first", F.min("doc").over(by_hull)).select(
        "doc", "at", (F.col("doc") > F.col("first")).alias("repeated"),
        ((F.min("hull").over(by_core) != F.max("hull").over(by_core)) & (F.min("doc").over(by_core) != F.max("doc").over(by_core))).alias("open"),
    )
    return seen.where("repeated OR open").drop("open")


def cut_out(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge each text's repeated stretches and keep the bytes outside of them."""
    for part in parts:
        rows = []
        for row in part.itertuples():
            found = np.zeros((0, 2), np.int64) if row.found is None else np.array([(f["start"], f["end"]) for f in row.found]).clip(0, len(row.text))
            found = found[np.argsort(found[:, 0], kind="stable")]
            ends = np.maximum.accumulate(found[:, 1])
            new = np.flatnonzero(np.append(True, found[1:, 0] > ends[:-1])) if len(found) else []
            starts, ends = found[new, 0], ends[np.append(new[1:] - 1, len(ends) - 1)] if len(found) else []
            edges = [0, *np.column_stack([starts, ends]).ravel(), len(row.text)] if len(found) else [0, len(row.text)]
            kept = b"".join(row.text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((row.doc_id, kept, [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)]))
        yield pd.DataFrame(rows, columns=["doc_id", "kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts in a document with a smaller key.

    Returns ``doc_id``, ``kept`` (the remaining bytes, which may end
    within a character) and ``removed`` (the stretches taken out, as byte offsets).

    Texts are compared as UTF-8 as they were stored, not as they are left. Null
    texts are empty. Documents without a key count as later than all others.
    Documents that share a key are not earlier than each other, so repeated rows
    keep what only they have. Strings must have at least 24 bytes.
    """
    if length < 24:
        raise ValueError("strings must have at least 24 bytes")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    doc = F.col(key).cast("long")
    docs = docs.select(doc.alias("doc_id"), F.coalesce(doc, F.lit(NO_DOC)).alias("doc"), F.crc32(data).bitwiseAND(F.lit((1 << 24) - 1)).alias("tag"), data.alias("text"))
    sizes = widths(length)
    texts = docs.select("doc", "tag", "text")
    parts = (judged(texts.mapInPandas(first_ranges(length, sizes[0], part), RANGES)) for part in range(PARTS))
    open_ranges = reduce(DataFrame.union, map(materialize_and_free, parts))
    start = (F.col("at") % MOST_BYTES - length).alias("start")
    tag = F.floor(F.col("at") / MOST_BYTES)
    found = None
    for wide, width in zip(sizes, [*sizes[1:], None]):
        rows = open_ranges.select("doc", tag.alias("tag"), start, "repeated")
        spans = rows.where("repeated").select("doc", "tag", "start", (F.col("start") + wide - 1 + length).alias("end"))
        found = spans if found is None else found.union(spans)
        if width:
            of_text = rows.where("NOT repeated").groupBy("doc", "tag").agg(F.collect_list("start").alias("starts"))
            met = texts.join(of_text, ["doc", "tag"])
            open_ranges = materialize_and_free(judged(met.mapInPandas(split_ranges(length, wide, width), RANGES)))
    found = found.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    cut = docs.join(found, ["doc", "tag"], "left").select("doc_id", "text", "found")
    return cut.mapInPandas(cut_out, "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>")
