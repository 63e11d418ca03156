"""The quality counts against a direct Python count, on made-up texts."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.llm.quality import PROSE_RULES, keep_good, quality_report

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def same(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_report(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = counted(text)
        assert tuple(got[i][f] for f in FIELDS) == want, repr(text)[:200]
        assert got[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_odd_texts(spark):
    same(
        spark,
        [None, "", " \t\n", "one", "a b", "a b c", "a a a a", "x y z x y z", "é ü \x85 𝄞𝄞", "a\x0bb\x0cc\rd",
         "same line\nsame line\n\n \nsame line ", "# * <b> & 100%", " ".join(f"w{i % 700}" for i in range(30_000))],
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \n#é\t", max_size=60), min_size=1, max_size=40))
def test_random_texts(spark, texts):
    same(spark, texts)


def test_clashing_columns_and_empty_table(spark):
    prose = " ".join(f"The river{i} of valley{i}." for i in range(20))
    rows = spark.createDataFrame([(1, prose, "a", 2), (2, "too short", "b", 3), (2, None, None, None)], "doc_id long, text string, parts string, counts long")
    kept = keep_good(rows)
    assert kept.columns == rows.columns
    assert [tuple(r) for r in kept.collect()] == [(1, prose, "a", 2)]
    assert keep_good(rows.limit(0)).count() == 0
    assert keep_good(rows, PROSE_RULES[:1]).count() == 3
