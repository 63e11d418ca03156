"""The near-duplicate join against all pairs compared directly, on texts made up for the test."""

import random

import pytest

from keyflow.llm import jaccard
from keyflow.llm.components import connected_components
from keyflow.llm.jaccard import choose_bands, keep_one, near_classes


def grams(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute(rows):
    sets = [grams(t) for _, t in rows]
    near = [
        [j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)
    ]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((rows[i][0], min(rows[j][0] for j in seen), len(near[i])))
    return sorted(out)


def made_up(seed, n_groups, copies):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    texts = [None, "", " \n", "lone", "lone", "Lone", "two words"]
    for _ in range(n_groups):
        base = [word() for _ in range(rng.randint(4, 90))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, copies)):
            edited = list(base)
            for _ in range(rng.randint(0, 2)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [512, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block)
    rows = made_up(3, 25, 20)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_classes(df, recall=0.9999).select("doc_id", "class_id", "n_links")
    want = brute(rows)
    assert sorted(map(tuple, got.collect())) == want
    kept = keep_one(df, recall=0.9999)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c, _ in want})


def test_repeated_rows_nulls_and_clashing_names(spark):
    text = "the same words in the same order as before"
    rows = [(1, text, 7), (1, text, 7), (None, text, None), (None, None, None), (2, "something else altogether", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id long")
    got = near_classes(df)
    assert got.columns == ["doc_id", "text", "class_id", "_class_id", "n_links"]
    assert sorted((r["_class_id"] or -1, r["n_links"]) for r in got.collect()) == [(-1, 0), (1, 2), (1, 2), (1, 2), (2, 0)]
    kept = keep_one(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 2]
    assert keep_one(df.limit(0)).count() == 0


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = choose_bands(similarity, 0.99)
        assert bands * rows <= jaccard.MAX_HASHES and 1 - (1 - similarity**rows) ** bands >= 0.99


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}
