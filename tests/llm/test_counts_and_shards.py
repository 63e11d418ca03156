"""Sharding, section counts, nearest neighbours and document scores against direct computation on made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import neighbours
from keyflow.llm.attribution import encode, encoding, section_counts
from keyflow.llm.jobs import vocabulary
from keyflow.llm.maxent import score_documents
from keyflow.llm.neighbours import nearest
from keyflow.llm.shards import shard_by_bytes


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(1)
    texts = ["hot " * 20] * 1500 + [f"text {i % 2000} " * rng.randint(1, 40) for i in range(3000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_by_bytes(docs, 7).collect()
    assert len(rows) == len(texts)
    size, slots, homes = Counter(), {}, {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(r["text"], set()).add(r["shard"])
    mean = sum(size.values()) / 7
    assert len(size) == 7 and all(abs(n - mean) <= 0.01 * mean + 2000 for n in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 2


def test_shards_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", 5)] * 9 + [(None, None, None)], "doc_id long, text string, shard int")
    got = shard_by_bytes(docs, 3)
    assert got.columns == ["doc_id", "text", "shard", "size", "_shard", "slot"] and got.count() == 10
    assert shard_by_bytes(docs.limit(0), 3).count() == 0


def test_section_tokens_add_up(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    texts = ["One line.\n\nAnother líne – 💑 here\n  and more", "", None, "\n\n", "no break " * 5000]
    got = section_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["section"])
        assert len(own) == len((text or "").split("\n"))
        assert sum(r["n_tokens"] for r in own) == len(encoding(ranks)[0].encode_ordinary(text or ""))
        assert [(text or "")[r["start"] : r["end"]].removesuffix("\n") for r in own] == (text or "").split("\n")


def test_boundary_tokens_belong_to_the_section_of_their_first_character(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoder = encoding(ranks)[0]
    texts = ["a\n\n\n\nb", "  \n  \n\n x\ny", "é\n💑💑\n\nend\n", " \n" * 700 + "z"]
    want = Counter()
    for i, text in enumerate(texts):
        lines = [line for line, char in zip((text[:at].count("\n") for at in range(len(text))), text) for _ in char.encode()]
        at = 0
        for token in encoder.decode_tokens_bytes(encoder.encode_ordinary(text)):
            want[i, lines[at]] += 1
            at += len(token)
    got = section_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).where("n_tokens > 0").collect()
    assert {(r["doc_id"], r["section"]): r["n_tokens"] for r in got} == want


def test_sections_of_very_long_texts(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoder, spaces, _ = encoding(ranks)
    for text in ["a" + " " * 5000 + "b", "\n" * 3000 + "b" + "\t" * 2000, " " * 999 + "\xa0" * 4 + "\nb", "a" + " " * 1500]:
        assert encode(text, encoder, spaces) == encoder.encode_ordinary(text)
    rows = spark.createDataFrame([(1, " " * 1_000_000 + "b"), (2, "a\n" * 300_000)], "doc_id long, text string")
    got = section_counts(rows, ranks).groupBy("doc_id").agg(F.count("*").alias("lines"), F.sum("n_tokens").alias("tokens")).collect()
    assert {r["doc_id"]: r["lines"] for r in got} == {1: 1, 2: 300_001}
    assert {r["doc_id"]: r["tokens"] for r in got}[2] == 600_000


def test_sections_of_repeated_rows_clashing_names_and_empty_tables(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "a\nb", "x", 5)] * 2, "doc_id long, text string, sections string, section_tokens int")
    assert [tuple(r) for r in section_counts(docs, ranks).orderBy("section").collect()] == [(1, 0, 0, 2, 2)] * 2 + [(1, 1, 2, 4, 1)] * 2
    assert section_counts(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("block", [16_384, 1024])
def test_neighbours_reach_the_recall(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 16))
    x[::3] = x[0]  # a third of the rows is one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5001, None), (5002, [0.0] * 16), (5003, [math.nan] * 16), (5004, [None] * 16), (5005, [1.0, 2.0]), (5020, [3.0, 1.0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = 0
    for q in range(0, 3000, 20):
        own = got[got["query_id"] == q].sort_values("rank")
        scores = x @ x[q]
        scores[q] = -np.inf
        assert list(own["rank"]) == list(range(1, 11))
        assert np.allclose(own["score"], scores[own["vec_id"]], atol=1e-12)
        hits += (own["score"] >= np.sort(scores)[-10] - 1e-9).sum()
    assert hits >= 0.9 * 10 * 150
    assert got[got["query_id"] == 5020]["vec_id"].tolist() == [5005]


def test_scores_beat_word_shares_on_held_out_text(spark):
    rng = random.Random(2)
    halves = [["red", "blue", "green"], ["eins", "zwei", "drei"]]
    texts = [" ".join(rng.choices(halves[i % 2], k=30)) for i in range(300)] + [None, "", "never seen"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = lambda t: [*(t or "").lower().split(), ""]
    count = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in tokens(t))
    total = sum(count.values())
    for i, text in enumerate(texts):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in tokens(text))
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["n_tokens"] == len(tokens(text))
        assert got[i]["n_known"] == sum(count[w] > 0 for w in tokens(text)) and got[i]["held_out"] == (i % 5 == 1)
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
