"""Source mixing: exponents against direct formulas, budgets against drawn tokens; texts are made up."""

import math

import pytest

from keyflow.llm.mixing import mix_sources, source_exponent

SIZES = {"big": 600, "mid": 200, "small": 60, None: 40}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"word{i} " * 10, s) for i, s in enumerate(s for s, n in SIZES.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def drawn(df):
    return {r["source"]: r["n"] for r in df.groupBy("source").count().withColumnRenamed("count", "n").collect()}


def test_exponent_meets_either_target(spark):
    total = sum(SIZES.values())
    shares = spark.createDataFrame([(n / total,) for n in SIZES.values()], "share double")
    a = source_exponent(shares, max_repeats=3)
    assert (600 / 40) ** (1 - a) == pytest.approx(3, abs=1e-6)
    b = source_exponent(shares, entropy=1.2)
    p = [(n / total) ** b for n in SIZES.values()]
    assert -sum(x / sum(p) * math.log(x / sum(p)) for x in p) == pytest.approx(1.2, abs=1e-6)
    assert source_exponent(shares, entropy=9) == 0 and source_exponent(shares, max_repeats=1) == pytest.approx(1)


def test_every_document_is_drawn_and_none_too_often(docs):
    mixed = mix_sources(docs, max_repeats=3).cache()
    times = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
    assert len(times) == docs.count() and max(times) == 3
    n = drawn(mixed)
    assert n["big"] == 600 and n[None] == 120
    a = 1 - math.log(3) / math.log(15)
    for source in ("mid", "small"):
        assert n[source] == pytest.approx(SIZES[source] * (SIZES[source] / 600) ** (a - 1), abs=4)
    half = drawn(mixed.where("mix_order < 0.5"))
    assert all(half[s] == pytest.approx(n[s] / 2, rel=0.25) for s in n)


def test_budget_is_met(docs):
    n = drawn(mix_sources(docs, max_repeats=None, entropy=math.log(4), budget=2000))
    assert all(x == pytest.approx(50, abs=4) for x in n.values())


def test_empty_texts_clashing_names_and_empty_table(spark):
    rows = [(1, None, "a", 5), (1, None, "a", 5), (None, "", None, 6), (3, "x y", "b", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")
    mixed = mix_sources(df)
    assert mixed.columns == [*df.columns, "_epoch", "mix_order"]
    assert sorted(map(str, mixed.select(df.columns).collect())) == sorted(map(str, df.collect()))
    assert mix_sources(df.limit(0)).count() == 0


def test_an_empty_document_is_drawn_wherever_it_comes(spark):
    df = spark.createDataFrame([(1, "some words", "a"), (2, "", "a")], "doc_id long, text string, source string")
    for seed in range(5):
        assert sorted(r["doc_id"] for r in mix_sources(df, seed=seed).collect()) == [1, 2]
