"""Hard negatives by the threshold algorithm: rows of another label that score just below an anchor's positives.

Vectors are rounded to integers and dealt into blocks. A block keeps, for every
dimension, its rows sorted by their value there. For an anchor the lists are
read from the end that its sign asks for, all to the same depth; each row met
is scored in full. No unread row can score above the sum of the anchor's
products with the values last read, so reading stops once that sum is below the
last score still needed. Anchors travel to the blocks, never blocks to anchors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import first_rows
from keyflow.session import materialize

#: Rows of a block on average; hashing keeps a block below the 65,536 rows that its lists can number.
BLOCK_ROWS = 49_152
#: Smaller tables are dealt into up to so many blocks of at least so many rows, so that several tasks search.
LEAST_BLOCKS, LEAST_ROWS = 16, 2048
#: Most anchors that meet a block in one task.
ANCHORS_AT_ONCE = 262_144
#: Rounded components stay below this, so that scores of up to 2,048 dimensions fit 64 bits.
COMPONENT_LIMIT = 1 << 26

INDEX = "dim int, block int, ids binary, labels binary, asks binary, matrix binary, lists binary"
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def build_block(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One row with a block's vectors and, for every dimension, its row numbers in ascending order of value."""
    x = np.stack(rows["v"]).astype(np.int32)
    lists = np.argsort(x, axis=0, kind="stable").T.astype(np.uint16)
    packed = (rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), rows["asks"].to_numpy(bool), x, lists)
    return pd.DataFrame([(group[0], group[1], *(np.ascontiguousarray(a).tobytes() for a in packed))], columns=[c.split()[0] for c in INDEX.split(", ")])


class Block:
    """A block's arrays, and the search through its sorted lists."""

    def __init__(self, row):
        self.ids, self.labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
        self.asks = np.frombuffer(row.asks, bool)
        self.x = np.frombuffer(row.matrix, np.int32).reshape(len(self.ids), row.dim).astype(np.int64)
        self.lists = np.frombuffer(row.lists, np.uint16).reshape(row.dim, len(self.ids))
        self.most = int(np.abs(self.x).max(initial=0))
        self.floats = self.x.astype(np.float64)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact integer inner products; floating point is used where it is exact, as it is faster."""
        if self.most * int(np.abs(anchor).sum()) < 1 << 53:
            return (self.floats[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.x[rows] @ anchor

    def best(self, anchor: np.ndarray, fits: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, both ends included, the ``k`` best rows that fit: their numbers and scores."""
        n, dims = len(self.ids), np.flatnonzero(anchor)
        up = anchor[dims] > 0
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        unread, depth, step = np.ones(n, bool), 0, 32
        while True:
            end = min(n, depth + step) if len(dims) else n
            met = np.zeros(n, bool)
            met[self.lists[dims[up], n - end : n - depth]] = True
            met[self.lists[dims[~up], depth:end]] = True
            fresh = np.flatnonzero(met & unread if len(dims) else unread)
            unread[fresh] = False
            fresh = fresh[fits[fresh]]
            rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, self.scores(fresh, anchor)])
            found = [self.top(rows, scores, low, high, k) for low, high in windows]
            if end == n or not unread.any():
                return found
            last = np.where(up, self.lists[dims, n - end], self.lists[dims, end - 1])
            threshold = int(self.x[last, dims] @ anchor[dims])
            if all(threshold < (s[-1] if len(s) == k else low) for (_, s), (low, _) in zip(found, windows)):
                return found
            depth, step = end, step * 2

    def top(self, rows: np.ndarray, scores: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        inside = (scores >= low) & (scores <= high)
        rows, scores = rows[inside], scores[inside]
        if len(scores) > k:
            best = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[best], scores[best]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


def search(k: int, percent: tuple[int, int] | None) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search one block for its anchors: their positives without ``percent``, else negatives within it of each positive."""
    everything = [(-(1 << 63), (1 << 63) - 1)]

    def run(index: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = [np.empty((0, 5), np.int64)]
        block = Block(next(index.itertuples())) if len(index) and len(anchors) else None
        for a in anchors.itertuples() if block else ():
            own = block.labels == a.label
            if percent is None:
                fits, windows, of = own & (block.ids != a.anchor_id), everything, [(0, 0)]
            else:
                of = [(p["id"], p["score"]) for p in a.positives]
                fits, windows = ~own, [(-(-percent[0] * s // 100), percent[1] * s // 100) for _, s in of]
            for (rows, scores), (positive, score) in zip(block.best(np.frombuffer(a.v, np.int32).astype(np.int64), fits, windows, k), of):
                fixed = np.tile([a.anchor_id, positive, score], (len(rows), 1))
                out.append(np.column_stack([fixed, block.ids[rows], scores]))
        return pd.DataFrame(np.concatenate(out), columns=[c.split()[0] for c in FOUND.split(", ")])

    return run


def anchors_of(blocks):
    for part in blocks:
        for row in part.itertuples():
            block = Block(row)
            at = np.flatnonzero(block.asks)
            vectors = [v.tobytes() for v in block.x[at].astype(np.int32)]
            yield pd.DataFrame({"dim": row.dim, "anchor_id": block.ids[at], "label": block.labels[at], "v": vectors})


def rounded(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null if one is null, not finite or too large."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < COMPONENT_LIMIT, F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    Scores are inner products of the vectors times ``scale``, rounded down. An
    anchor's positives are the ``positives`` best other rows of its label; for
    each, the ``negatives`` best rows of other labels that score between the two
    percentages of the positive's score are returned. Ties go to the smaller key.

    Rows without a key, a label or a vector take no part, nor do vectors with a
    null, non-finite or huge component (``COMPONENT_LIMIT``). Rows that share a
    key count once, by the smallest label and vector. Vectors of different length
    never meet. An empty table gives no rows.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), rounded(F.col(vector), scale).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).dropna()
    sizes = rows.groupBy(F.size("v").alias("dim")).agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.least(F.lit(LEAST_BLOCKS), F.ceil(F.count("*") / LEAST_ROWS))).cast("int").alias("blocks"),
        F.ceil((F.count_if("asks") + 1) / ANCHORS_AT_ONCE).cast("int").alias("parts"),
    )
    sizes = F.broadcast(materialize(sizes))  # a row for each length of vectors
    dealt = first_rows(rows, ["id"], ["label", "v", "asks"]).withColumn("dim", F.size("v")).join(sizes, "dim")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    index = materialize(dealt.groupBy("dim", block).applyInPandas(build_block, INDEX))
    anchors = index.mapInPandas(anchors_of, "dim int, anchor_id bigint, label bigint, v binary")

    def met(asked: DataFrame, k: int, within: tuple[int, int] | None) -> DataFrame:
        """Bring the anchors to every block and keep the best ``k`` rows over all blocks."""
        spread = index.join(sizes, "dim").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("blocks", "parts")
        part = F.pmod(F.xxhash64("anchor_id"), F.col("parts")).cast("int").alias("part")
        sent = asked.join(sizes, "dim").select(*asked.columns, part, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        at = ["dim", "block", "part"]
        found = spread.groupBy(*at).cogroup(sent.groupBy(*at)).applyInPandas(search(k, within), FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    own = met(anchors, positives, None).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = met(anchors.join(own, "anchor_id"), negatives, percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
