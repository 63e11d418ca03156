"""The trie of branched conversations against one built in memory; the chat turns are made up for the test."""

import hashlib
import random

import pytest

from keyflow.llm import branches as br


def expected(turns, branches):
    stored = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(rows)] for c, rows in stored.items()}
    built = {}
    for c, own in stored.items():
        base, head = branches.get(c, (c, 0))
        built[c] = stored.get(base, [])[:head] + own[head:]
    members = {}
    for c, rows in built.items():
        for d in range(len(rows) + 1):
            members.setdefault(tuple(rows[:d]), []).append(c)
    out = set()
    for node, of in members.items():
        d = len(node)
        below = [n for n in members if n[:d] == node]
        ends = ",".join(str(c) for c in sorted(of) if len(built[c]) == d)
        out.add((
            min(of), d, min(members[node[:-1]]) if d else None, len(of), sum(len(n) == d + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_a_trie_in_memory(spark, seed):
    rng = random.Random(seed)
    turns = [(c, rng.choice([None, 1, 2, 3, 4, 9]), rng.choice(["user", "bot", None]), rng.choice(["a", "bb", "", None, "hé"])) for c in range(60) for _ in range(rng.randint(1, 5))]
    turns += [(70 + c, t, "user", "same") for c in range(6) for t in range(c + 1)] + [(None, 1, "user", "x")] + turns[:9]
    branches = {c: (rng.choice([c - c % 10, 10_000]), rng.randint(0, 4)) for c in range(0, 80) if c % 7}
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS conv", "2 AS pos")
    made = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, head long")
    got = br.branch_trie(table, made).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(turns, branches)


def test_a_shared_fingerprint_is_noticed(spark, monkeypatch):
    """With tiny primes different prefixes collide under every seed, and that must not pass unseen."""
    monkeypatch.setattr(br, "PRIMES", (7, 5))
    monkeypatch.setattr(br, "BASES", (3, 2))
    monkeypatch.setattr(br, "SEEDS", range(1))
    turns = spark.createDataFrame([(c, t, "user", f"{c} {t}") for c in range(60) for t in range(3)], "conv_id long, turn long, role string, text string")
    with pytest.raises(RuntimeError):
        br.branch_trie(turns, spark.createDataFrame([], "conv_id long, base_id long, head long"))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert br.branch_trie(turns, spark.createDataFrame([], "conv_id long, base_id long, head long")).collect() == []
