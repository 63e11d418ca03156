"""Nearest neighbours by inner product, from forests of random-projection trees.

Vectors are dealt into blocks and queries into parts. Every block meets every
part once, in a task of its own that builds a forest on all vectors of the block.
A search visits leaves of all trees in order of their margin; the candidates in
them are ranked by their exact inner product. How many leaves, and of how many
trees, a block needs is measured there against brute force on some of its own vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

#: Rows of a block. Small tables have blocks of the least size, larger ones ``SPREAD`` blocks until these are full.
LEAST_ROWS, BLOCK_ROWS = 4_096, 131_072
SPREAD = 24
#: Most queries that meet a block in one task.
PART_ROWS = 65_536
LEAF_ROWS = 128
TREES = 6
#: Vectors of a block used to measure recall.
TRIALS = 48
#: Scores held at once.
CELLS = 1 << 23


class Forest:
    """Trees over the rows of one matrix; every split halves its rows, so equal vectors can't fill a leaf."""

    def __init__(self, x: np.ndarray, seed: int):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(x)) / LEAF_ROWS))))
        nodes, rng = (1 << self.depth) - 1, np.random.default_rng(seed)
        self.planes = rng.standard_normal((TREES, nodes, x.shape[1])).astype(np.float32)
        self.cuts = np.zeros((TREES, nodes), np.float32)
        self.leaves: list[np.ndarray] = []
        for tree in range(TREES):
            level = [np.arange(len(x))]
            for depth in range(self.depth):
                below = []
                for i, rows in enumerate(level):
                    node, half = (1 << depth) - 1 + i, len(rows) // 2
                    side = x[rows] @ self.planes[tree, node]
                    order = np.argpartition(side, half)
                    self.cuts[tree, node] = side[order[half]]
                    below += [rows[order[:half]], rows[order[half:]]]
                level = below
            self.leaves += level
        self.trees, self.visited = 1, 1 << self.depth

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """Which leaves of the trees in use each query looks into: (queries, leaves), those with the best margins."""
        far = np.zeros((len(queries), self.trees, 1), np.float32)
        for depth in range(self.depth):
            level = slice((1 << depth) - 1, (2 << depth) - 1)
            planes, cuts = self.planes[: self.trees, level], self.cuts[: self.trees, level]
            margin = (queries @ planes.reshape(-1, queries.shape[1]).T).reshape(far.shape) - cuts
            far = np.stack([np.maximum(far, margin), np.maximum(far, -margin)], axis=3).reshape(len(queries), self.trees, -1)
        far = far.reshape(len(queries), -1)
        return far <= np.partition(far, self.visited - 1, axis=1)[:, self.visited - 1 : self.visited]

    def scores(self, x: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Exact inner products with the candidates of each query, minus infinity elsewhere."""
        out = np.full((len(queries), len(x)), -np.inf)
        seen = self.visits(queries.astype(np.float32))
        for leaf in np.flatnonzero(seen.any(axis=0)):
            asking, rows = np.flatnonzero(seen[:, leaf]), self.leaves[leaf]
            out[np.ix_(asking, rows)] = queries[asking] @ x[rows].T
        return out

    def fit_budget(self, x: np.ndarray, k: int, recall: float, seed: int) -> None:
        """The fewest leaves, of all trees or of one, whose candidates hold enough true neighbours.

        As many leaves as one tree has are always enough, as they hold every row.
        Trials have different vectors and count alike, so a large group of equal
        rows can't speak for the others.
        """
        k = min(k, len(x) - 1)
        if k < 1:
            return
        kinds = np.unique(x, axis=0, return_index=True)[1]
        rows = np.random.default_rng(seed).choice(kinds, min(TRIALS, len(kinds)), replace=False)
        own = np.arange(len(rows)), rows
        true = x[rows] @ x.T
        true[own] = -np.inf
        least = np.partition(true, -k, axis=1)[:, -k][:, None]
        for sixteenths in (1, 2, 4, 8, 10, 12, 13, 14, 15):
            self.visited = -(-(1 << self.depth) * sixteenths // 16)
            for self.trees in (TREES, 1):
                found = self.scores(x, x[rows])
                found[own] = -np.inf
                if (np.minimum((found >= least - 1e-9).sum(axis=1), k) / k).mean() >= recall:
                    return
        self.trees, self.visited = 1, 1 << self.depth


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", recall: float = 0.97, seed: int = 0
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for every query row: ``query_id, rank, vec_id, score``.

    Queries are the rows for which ``is_query`` holds; a row never finds itself.
    Vectors that are null, zero or have a null or non-finite component take no
    part, and vectors of different length never meet. Rows that repeat a key
    count once, with one of their vectors. Ties go to the smaller key. ``recall`` is what each block's candidates must reach on its own trials.
    """
    kind = vectors.schema[vector].dataType
    as_stored = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>" if as_stored else "array<double>").alias("v"),
        is_query.alias("asks"), F.size(vector).alias("dim"),
    )
    full, small = (F.ceil(F.count("*") / n) for n in (BLOCK_ROWS, LEAST_ROWS))
    sizes = rows.groupBy("dim").agg(
        F.greatest(full, F.least(small, F.lit(SPREAD))).cast("int").alias("blocks"), F.ceil((F.count_if("asks") + 1) / PART_ROWS).cast("int").alias("parts")
    )

    def search(group: tuple, block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        (ids, x), (asking, queries) = matrix(block), matrix(asked)
        forest = Forest(x.astype(np.float32), seed)
        forest.fit_budget(x, k, recall, seed)
        step = max(1, CELLS // len(x))
        return pd.concat([best(forest.scores(x, queries[i : i + step]), asking[i : i + step], ids, k) for i in range(0, len(asking), step)])

    dealt = rows.join(F.broadcast(sizes), "dim")
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    blocks = dealt.select("dim", "id", "v", own("blocks", 0).alias("block"), to_all("parts").alias("part"))
    asked = dealt.where("asks").select(*(F.col(c).alias(c) for c in ("dim", "id", "v")), own("parts", 1).alias("part"), to_all("blocks").alias("block"))
    cell = ["dim", "block", "part"]
    found = blocks.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, each once, and their vectors."""
    if rows["id"].duplicated().any():
        rows = rows.assign(bytes=[v.astype(np.float64).tobytes() for v in rows["v"]]).sort_values(["id", "bytes"]).drop_duplicates("id")
    rows = rows.sort_values("id")
    return rows["id"].to_numpy(np.int64), np.stack(rows["v"]).astype(np.float64)


def best(scores: np.ndarray, asking: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query but its own, ties to the smaller id; ``ids`` ascend."""
    at = np.searchsorted(ids, asking).clip(max=len(ids) - 1)
    own = np.flatnonzero(ids[at] == asking)
    scores[own, at[own]] = -np.inf
    least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))][:, None]
    query, row = np.nonzero((scores >= least) & (scores > -np.inf))
    score = scores[query, row]
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pd.DataFrame({"query_id": asking[query[kept]], "vec_id": ids[row[kept]], "score": score[kept]})
