"""Hard negatives against a direct computation; the vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import hard_negatives as hn


def expected(rows, anchors, k=5):
    x = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows}
    out = set()
    for a in anchors:
        label, v = x[a]
        scored = sorted((-int(w @ v), i, other) for i, (other, w) in x.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("least_rows", [2048, 50])
def test_equal_to_a_direct_search(spark, monkeypatch, least_rows):
    monkeypatch.setattr(hn, "LEAST_ROWS", least_rows)
    rng = np.random.default_rng(2)
    x = rng.standard_normal((900, 6)).round(1)
    x[::3] = x[0]  # ties: a third of the rows is one vector
    x[4] = 0
    x[20:40, 1:] = 0
    x[880:] *= 1e4  # beyond exact floating point
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(x)] + [(1000, [1.0, 2.0], 0), (1001, [2.0, 2.0], 0), (1002, [1.5, 2.0], 1)]
    odd = [(2000, None, 1), (2020, [math.nan] * 6, 1), (2040, [None] + [1.0] * 5, 1), (2060, [1.0] * 6, None), (None, [9.0] * 6, 1), (2080, [1e300] * 6, 1)]
    table = spark.createDataFrame(rows + odd + rows[:200], "vec_id long, embedding array<double>, label int").withColumn("dim", F.lit("extra"))
    got = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(set(got)) == len(got)
    assert set(got) == expected(rows, [i for i, _, _ in rows if i % 20 == 0])


def test_reading_stops_early_where_one_dimension_decides():
    x = np.zeros((20_000, 3), np.int32)
    x[:, 0] = np.arange(20_000)
    frame = {"id": np.arange(20_000), "label": 0, "v": list(x), "asks": False}
    block = hn.Block(next(hn.build_block((3, 0), hn.pd.DataFrame(frame)).itertuples()))
    scored = []
    score = block.scores
    block.scores = lambda rows, anchor: scored.append(len(rows)) or score(rows, anchor)
    ((rows, _),) = block.best(np.array([2, 0, 0]), np.ones(20_000, bool), [(0, 1 << 40)], 5)
    assert rows.tolist() == [19_999, 19_998, 19_997, 19_996, 19_995] and sum(scored) < 100


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.hard_negatives(empty, F.col("vec_id") % 20 == 0).collect() == []
