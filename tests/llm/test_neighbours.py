"""Recall of the nearest-neighbour search; the vectors are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm import neighbours
from keyflow.llm.neighbours import Forest, nearest

BLOCK_ROWS = 16_384


def test_a_common_vector_does_not_lower_the_recall_of_others():
    rng, k = np.random.default_rng(5), 20
    x = rng.standard_normal((BLOCK_ROWS, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    common = rng.random(BLOCK_ROWS) < 0.12
    x[common] = x[np.flatnonzero(common)[0]]
    forest = Forest(x.astype(np.float32), 0)
    forest.fit_budget(x, k, 0.97, 0)
    asked = np.flatnonzero(~common)[:200]
    true, found = x[asked] @ x.T, forest.scores(x, x[asked])
    true[np.arange(200), asked] = found[np.arange(200), asked] = -np.inf
    least = np.partition(true, -k, axis=1)[:, -k][:, None]
    assert (np.minimum((found >= least - 1e-9).sum(axis=1), k) / k).mean() >= 0.95


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    rows = [(i, [1.0, float(i)], "x", 0) for i in range(5)] * 2 + [(None, [1.0, 1.0], "x", 0), (9, None, "x", 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string, rank int")
    got = nearest(vectors, F.col("vec_id") == 2, k=10)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(2, 1, 4, 9.0), (2, 2, 3, 7.0), (2, 3, 1, 3.0), (2, 4, 0, 1.0)]
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_each_block_of_vectors_is_sent_once_however_many_blocks_there_are(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_ROWS", 40)
    monkeypatch.setattr(neighbours, "PART_ROWS", 1_000)
    seen = spark.sparkContext.accumulator(0)
    pack = neighbours.matrix

    def counted(rows):
        seen.add(len(rows))
        return pack(rows)

    monkeypatch.setattr(neighbours, "matrix", counted)
    x = np.random.default_rng(3).standard_normal((800, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest(vectors, F.col("vec_id") % 20 == 0, k=5, recall=1.0).orderBy("query_id", "rank").collect()
    assert seen.value == 800 + 40 * 20  # every vector once, every query once for each of 20 blocks
    true = x[::20] @ x.T
    true[np.arange(40), np.arange(0, 800, 20)] = -np.inf
    assert [r["vec_id"] for r in got] == np.argsort(-true, axis=1)[:, :5].ravel().tolist()
