"""Join of near-equal texts by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands and texts that agree on a band become
candidates; every candidate pair is then verified on its full n-gram sets.
Equal texts are folded into one before that, and a large group of different
texts is verified in blocks by matrix products, so that no task holds a whole
group and no pair is ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import free_name
from keyflow.llm.components import connected_components
from keyflow.session import materialize

MAX_HASHES = 256
#: Texts verified against each other at once; larger groups are cut into pairs of such blocks.
BLOCK_TEXTS = 512
#: Columns of the n-gram matrix held at once.
MATRIX_COLUMNS = 1 << 14
#: Words whose hashes a worker remembers before it starts anew.
WORD_MEMO = 1 << 19


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective rows for which pairs at ``similarity`` still meet with ``recall``.

    A pair of similarity s agrees on one of b bands of r rows with probability
    1 - (1 - s^r)^b.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_MEMO:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngram_set(text: str, n: int, memo: WordHashes) -> np.ndarray:
    """The distinct n-grams of a text as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z lowered; a text
    of fewer than n words is one n-gram, a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
    n = min(n, len(h))
    grams = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - n + 1 + k]
    return np.unique(mixed(grams))


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash for each band of the MinHash signature of an n-gram set."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 1024):
        part = grams[start : start + 1024, None] * seeds
        np.minimum(least, (part ^ (part >> np.uint64(31))).min(axis=0), out=least)
    out = np.zeros(bands, np.uint64)
    for column in least.reshape(bands, rows).T:
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each set of ``left`` shares with each of ``right`` (both index ``sets``)."""
    where = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = np.cumsum(times > 1) - 1  # n-grams of a single text can't be shared
    keep = times[column] > 1
    where, column = where[keep], often[column[keep]]
    order = np.argsort(column, kind="stable")
    where, column = where[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
        m = np.zeros((len(sets), min(MATRIX_COLUMNS, width - start)), np.float32)
        m[where[a:b], column[a:b] - start] = 1
        total += m[left] @ m[right].T
    return total


def roots(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index each one reaches."""
    label = np.arange(len(near))
    for i in range(len(near)):
        if label[i] == i:
            reached = np.zeros(len(near), bool)
            edge = np.zeros(len(near), bool)
            edge[i] = True
            while edge.any():
                reached |= edge
                edge = near[edge].any(axis=0) & ~reached
            label[reached] = i
    return label


def verified(group: pd.DataFrame, n: int, similarity: float, memo: WordHashes) -> pd.DataFrame:
    """Links among one group's texts, or between its two blocks, as counts per text and a link to a root."""
    ids, copies, side = group["text_id"].to_numpy(), group["copies"].to_numpy(), group["side"].to_numpy()
    sets = [ngram_set(t, n, memo) for t in group["body"]]
    size = np.array([len(s) for s in sets], np.float32)
    two = bool(side.any())
    left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if two else (np.arange(len(ids)),) * 2
    shared = shared_counts(sets, left, right)
    near = shared >= similarity * (size[left][:, None] + size[right] - shared) - 1e-4
    full = np.zeros((len(ids), len(ids)), bool)
    full[np.ix_(left, right)] = near
    full |= full.T
    np.fill_diagonal(full, False)
    return pd.DataFrame({"text_id": ids, "links": full.astype(np.int64) @ copies, "root": ids[roots(full)]})


def near_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """Add to every row the class of near-equal texts it belongs to and its number of links.

    Two texts are linked when the Jaccard similarity of their n-gram sets is
    high enough (``how`` goes to ``classed``); a class is what links connect.
    Adds ``class_id``, the smallest ``key`` of the class, and ``n_links``, the
    other rows linked to the row, copies of its own text included. A text
    without words links to nothing and is its own class.
    """
    cls, links = free_name(docs, "class_id"), free_name(docs, "n_links")
    return classed(docs, key, text, **how).select(
        *(F.col(f"row.`{c}`") for c in docs.columns),
        F.when(F.col("class").isNull(), F.col(f"row.`{key}`")).otherwise(F.col("head")).alias(cls),
        F.coalesce("links", F.lit(0)).alias(links),
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One row of each class of near-equal texts, the one with the smallest ``key``, with its own columns.

    Rows whose text has no words all stay.
    """
    rows = classed(docs, key, text, **how)
    heads = rows.where(F.col("class").isNotNull() & F.col(f"row.`{key}`").eqNullSafe(F.col("head"))).dropDuplicates(["class"])
    return heads.select("row.*").union(rows.where(F.col("class").isNull()).select("row.*"))


def classed(docs: DataFrame, key: str, text: str, n: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Every row as a struct ``row``, with ``class`` (null without words), the class's smallest key ``head``, and ``links``.

    Pairs at exactly ``similarity`` are found with probability ``recall`` at
    least, closer ones with more.
    """
    worded = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     ")) != ""
    keyed = docs.select(F.when(worded, F.unhex(F.md5(text))).alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    bodies = keyed.where(F.col("key").isNotNull()).select("key", F.col(f"row.`{text}`").alias("body"), F.col(f"row.`{key}`").alias("id"))
    texts = _distinct_texts(bodies, n, *choose_bands(similarity, recall))
    found = texts.join(_link(bodies, texts, n, similarity), "text_id", "left").select(
        "key",
        F.coalesce("component", "text_id").alias("class"),
        "head",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    found = materialize(found)
    heads = found.groupBy("class").agg(F.min("head").alias("head"))
    return keyed.join(found.drop("head").join(heads, "class"), "key", "left")


def _distinct_texts(bodies: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Each different text once: its key, a number, its copies and its band hashes."""

    def signatures(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = WordHashes()
        for part in parts:
            yield pd.Series([band_hashes(ngram_set(t, n, memo), bands, rows).view(np.int64) for t in part])

    signature = F.pandas_udf(signatures, "array<bigint>")
    once = (
        bodies.select("key", "id", signature("body").alias("bands"))
        .groupBy("key")
        .agg(F.count("*").alias("copies"), F.min("id").alias("head"), F.first("bands").alias("bands"))
    )
    return materialize(once.withColumn("text_id", F.monotonically_increasing_id()))


def _link(bodies: DataFrame, texts: DataFrame, n: int, similarity: float) -> DataFrame:
    """``(text_id, component, links)`` of the texts linked to another text."""
    banded = texts.select("text_id", F.posexplode("bands").alias("band", "hash"))
    hubs = banded.groupBy("band", "hash").agg(F.min("text_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(banded.join(hubs, ["band", "hash"]).select(F.col("text_id").alias("a"), F.col("hub").alias("b")))
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = candidates.join(sizes, "component").join(texts.drop("bands"), candidates["node"] == texts["text_id"])
    members = members.select("key", "text_id", "copies", "component", "blocks")
    # One row of text for each: copies are folded before the shuffle.
    once = bodies.join(members.select("key"), "key", "left_semi").groupBy("key").agg(F.first("body").alias("body"))
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    # Every block meets itself and each other block once; a pair of blocks (i, j) has i on side 0 and j on side 1.
    tasks = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j"), (F.col("block") > other).cast("int").alias("side")),
    )
    dealt = (
        members.join(once, "key")
        .withColumn("block", block)
        .select("text_id", "copies", "component", "body", F.explode(tasks).alias("task"))
        .select("text_id", "copies", "component", "body", "task.*")
    )
    group = ["component", "i", "j"]

    def verify(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordHashes()
        for rows in whole_groups(parts, group):
            yield verified(rows, n, similarity, memo)

    checked = materialize(
        dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(verify, "text_id bigint, links bigint, root bigint")
    )
    linked = connected_components(checked.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    counts = checked.groupBy("text_id").agg(F.sum("links").alias("links"))
    return counts.join(linked, counts["text_id"] == linked["node"]).select("text_id", "component", "links")


def whole_groups(parts: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches into one frame for each group, holding no more than a group and a batch."""
    waiting: list[pd.DataFrame] = []
    last = None
    for part in parts:
        if not len(part):
            continue
        codes = part[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if waiting and tuple(codes[a]) != last:
                yield pd.concat(waiting, ignore_index=True)
                waiting = []
            waiting.append(part.iloc[a:b])
            last = tuple(codes[a])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)
