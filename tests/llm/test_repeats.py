"""Removal of repeated passages against a direct search; the texts are made up for the test."""

import glob
import random

import pytest

from keyflow.llm.repeats import remove_repeats


def expected(docs, length):
    first = {}
    for key, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            first[s] = min(first.get(s, 1 << 63), key if key is not None else 1 << 62)
    out = []
    for key, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < (key if key is not None else 1 << 62):
                gone[i : i + length] = [True] * length
        spans = [i for i in range(len(data) + 1) if (i < len(data) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((key, bytes(b for b, g in zip(data, gone) if not g), list(zip(spans[::2], spans[1::2]))))
    return out


def passages(seed):
    rng = random.Random(seed)
    words = ["ten", "owl", "é", "marsh", "of", "the", "light", "\0", "a\n", "雨"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(rng.randint(8, 60)) for _ in range(6)]
    docs = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 2)
            parts += [prose(rng.randint(0, 20)), passage[cut : rng.randint(cut, len(passage))]]
        docs.append((i * 3 % 151, "".join(parts)))
    docs += [(500 + i, docs[i][1]) for i in range(20)] + [(600, " " * 3000), (601, " " * 70 + "x" + " " * 49), (602, "ab" * 40), (603, "ab" * 25), (604, "ba" * 24)]
    return docs + [(700, None), (701, ""), (702, shared[0] * 200), (10_000_000_000, shared[1]), (None, shared[2]), (None, docs[0][1])]


@pytest.mark.parametrize("seed,length", [(1, 50), (2, 50), (3, 24), (4, 80)])
def test_equal_to_a_direct_search(spark, seed, length):
    docs = passages(seed)
    docs += docs[:5] + [(docs[7][0], docs[8][1])]  # repeated rows, and a key with two texts
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS tag", "'x' AS kept")
    got = [(r["doc_id"], bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in remove_repeats(table, length).collect()]
    order = lambda rows: sorted(rows, key=repr)
    assert order(got) == order(expected(docs, length))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_shuffle_files_of_finished_steps_are_freed(spark):
    def shuffled():
        folders = [str(f) for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = shuffled()
    cut = remove_repeats(spark.createDataFrame(passages(5), "doc_id long, text string"))
    assert shuffled() <= before
    assert cut.count() == len(passages(5))
