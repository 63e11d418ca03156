"""Quotation linking on messages made up for the test."""

from keyflow.llm.threads import first_ancestors, link_conversations, parse

FIRST = "Shall we meet on Monday?\nThe room is free."


def quoted(text):
    return "\n".join("> " + line for line in text.split("\n"))


def test_threads_from_whole_and_partial_quotes(spark):
    second = "Monday is fine.\n\nOn 3 May, Kim wrote:\n" + quoted(FIRST)
    third = "See you there.\n" + quoted(second)
    partial = "> the ROOM  is free.\nWhich room?"
    rows = [(1, 10, FIRST), (2, 20, second), (3, 30, third), (4, 25, partial), (5, 5, "> The room is free.\nToo early."), (6, 40, None), (7, 41, ""), (None, 1, "x")]
    got = {r["msg_id"]: r for r in link_conversations(spark.createDataFrame(rows, "msg_id long, sent_at long, text string")).collect()}
    assert {k: (r["conversation_id"], r["position"], r["parent_id"]) for k, r in got.items()} == {
        1: (1, 1, None), 2: (1, 2, 1), 4: (1, 3, 1), 3: (1, 4, 2), 5: (5, 1, None), 6: (6, 1, None), 7: (7, 1, None),
    }
    assert got[2]["text"] == "Monday is fine." and got[4]["text"] == "Which room?" and got[6]["text"] == ""


def test_first_of_equal_messages_is_the_source(spark):
    rows = [(i, i, "Same question?") for i in range(1, 30)] + [(50, 50, "Answer.\n> Same question?")]
    got = {r["msg_id"]: r["parent_id"] for r in link_conversations(spark.createDataFrame(rows, "msg_id long, sent_at long, text string")).collect()}
    assert got[50] == 1 and sum(p is not None for p in got.values()) == 1


def test_older_quotes_link_when_the_message_answered_is_missing(spark):
    texts = ["Where is the key?"]
    for said in ("Under the mat.", "Which mat?", "The green one.", "Found it."):
        texts.append(said + "\n" + quoted(texts[-1]))
    rows = [(i, i, t) for i, t in enumerate(texts) if i not in (1, 3)]
    got = {r["msg_id"]: (r["conversation_id"], r["parent_id"]) for r in link_conversations(spark.createDataFrame(rows, "msg_id long, sent_at long, text string")).collect()}
    assert got == {0: (0, None), 2: (0, 0), 4: (0, 2)}


def test_quotations_of_quotations_are_not_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("keyflow.session.checkpoint_root", lambda _: str(tmp_path))
    older = lambda i: "\n".join(f">> old line {i} {j}" for j in range(20_000))
    rows = [(0, 0, "Is it open?")] + [(i, i, f"Answer {i}.\n> Is it open?\n{older(i)}") for i in range(1, 21)]
    got = link_conversations(spark.createDataFrame(rows, "msg_id long, sent_at long, text string")).collect()
    assert {r["msg_id"]: r["parent_id"] for r in got} == {0: None} | {i: 0 for i in range(1, 21)}
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < 500_000


def test_empty_table(spark):
    assert link_conversations(spark.createDataFrame([], "msg_id long, sent_at long, text string")).count() == 0


def test_quote_marks_with_and_without_spaces():
    assert parse("a\n>b\n>>c\n> > d")["own"] == "a"
    assert parse("x\n> b\n>> c")["quoted"] == parse("b\n> c")["said"]


def test_ancestors_of_long_chains_and_wide_trees(spark):
    chain = [(i, i - 1) for i in range(1, 38)]
    wide = [(i, 100) for i in range(101, 160)] + [(200, 130)]
    got = dict(first_ancestors(spark.createDataFrame(chain + wide, "id long, parent_id long")).collect())
    assert got == {i: 0 for i, _ in chain} | {i: 100 for i, _ in wide}
    assert first_ancestors(spark.createDataFrame([], "id long, parent_id long")).count() == 0
