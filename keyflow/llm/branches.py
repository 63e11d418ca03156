"""The trie of conversations that branch off one another, from fingerprints instead of rebuilt texts.

A branched conversation is the head of another one followed by its own later
turns. A prefix is fingerprinted by sums of turn digests times powers of a base,
modulo primes. Such fingerprints compose: that of a head and that of a suffix
give that of both together, so running sums over the stored turns suffice and no
branched conversation is written out. Prefixes with equal fingerprints form a
node; that they are equal is verified through the turns they refer to.

All nodes with the same smallest member lie on one chain, and every chain hangs
on a node of another. Sums over subtrees are running sums along chains, once
the chains below them are added up by doubling the distance looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import keyed_scan, scan
from keyflow.session import materialize

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 1_299_721)
#: Digests are seeded anew if two different turns or prefixes ever share a fingerprint.
SEEDS = range(8)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def power(base: int, exponent: Column, prime: int) -> Column:
    """``base`` to a power below 2**32, modulo ``prime``."""
    out = F.lit(1).cast("long")
    for bit in range(32):
        factor = F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(pow(base, 1 << bit, prime))).otherwise(F.lit(1)).cast("long")
        out = out * factor % prime
    return out


def fingerprint(sums: list[Column]) -> Column:
    return F.pmod(sums[0], F.lit(PRIMES[0])) * (1 << 31) + F.pmod(sums[1], F.lit(PRIMES[1]))


def stored_turns(turns: DataFrame) -> DataFrame:
    """Turns numbered from 1 in each conversation, null turns first, ties by role and text: ``conv, pos, role, text``."""
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    first = rows.agg(F.min("turn")).first()[0] or 0
    rows = rows.withColumn("turn", F.coalesce(F.col("turn") - first + 1, F.lit(0)))
    return keyed_scan(rows, ["conv"], ["turn", "role", "text"], [scan("pos", "count")])


def prefix_sums(numbered: DataFrame, seed: int) -> DataFrame:
    """For every stored turn its digest and length, its term in both sums (``x0, x1``), and the sums up to it (``s0, s1``)."""
    rows = numbered.select("conv", "pos", F.xxhash64(F.lit(seed), "role", "text").alias("turn"), F.char_length("text").alias("chars"))
    terms = [(F.pmod("turn", F.lit(p)) * power(b, F.col("pos"), p) % p).alias(f"x{i}") for i, (p, b) in enumerate(zip(PRIMES, BASES))]
    return materialize(keyed_scan(materialize(rows.select("*", *terms)), ["conv"], ["pos"], [scan("s0", "sum", "x0"), scan("s1", "sum", "x1")]))


def branched_prefixes(sums: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All prefixes of the branched conversations, and the conversations with their lengths.

    A prefix has the fingerprint of itself (``node``) and of the one before it (``up``), and its last turn's digest and length.
    """
    sizes = sums.groupBy("conv").agg(F.max("pos").alias("own"))
    heads = branches.select(F.col("conv_id").cast("long").alias("conv"), F.col("base_id").cast("long").alias("base"), F.col("head").cast("long").alias("head"))
    convs = sizes.join(heads.dropna().groupBy("conv").agg(F.min(F.struct("base", "head")).alias("from")), "conv", "left")
    convs = convs.select("conv", "own", "from.base", F.greatest(F.coalesce("from.head", F.lit(0)), F.lit(0)).alias("head"))
    convs = convs.join(sizes.select(F.col("conv").alias("base"), F.col("own").alias("there")), "base", "left")
    taken = F.least("head", F.coalesce("there", F.lit(0)))
    convs = convs.select("conv", "own", "base", "head", taken.alias("taken"), (taken + F.greatest(F.col("own") - F.col("head"), F.lit(0))).alias("length"))

    at = sums.select(F.col("conv").alias("of"), F.col("pos").alias("upto"), F.struct("s0", "s1").alias("sum"))
    ends = convs.join(at.withColumnsRenamed({"of": "base", "upto": "taken", "sum": "begin"}), ["base", "taken"], "left")
    ends = materialize(ends.join(at.withColumnsRenamed({"of": "conv", "upto": "head", "sum": "skip"}), ["conv", "head"], "left"))

    head = ends.where("taken > 0").select(F.col("conv").alias("member"), "length", F.col("base").alias("conv"), F.explode(F.expr("sequence(1L, taken)")).alias("pos"))
    head = head.join(sums, ["conv", "pos"])
    rest = sums.join(ends.withColumn("member", F.col("conv")), "conv").where("pos > head")

    def prefixes(rows: DataFrame, depth: Column, shifted) -> DataFrame:
        now, before = ([shifted(i, F.col(f"s{i}") - (F.col(f"x{i}") if less else 0)) for i in (0, 1)] for less in (False, True))
        return rows.select(
            "member", depth.alias("depth"), fingerprint(now).alias("node"), fingerprint(before).alias("up"), "turn", "chars", (depth == F.col("length")).alias("last")
        )

    def after_head(i: int, total: Column) -> Column:
        """The head's sum plus that of the own turns since the head, moved to the positions they now have."""
        prime, back = PRIMES[i], pow(BASES[i], -1, PRIMES[i])
        since = F.pmod(total - F.coalesce(f"skip.s{i}", F.lit(0)), F.lit(prime))
        return F.coalesce(f"begin.s{i}", F.lit(0)) + since * power(back, F.col("head") - F.col("taken"), prime) % prime

    own = prefixes(rest, F.col("taken") + F.col("pos") - F.col("head"), after_head)
    return own.union(prefixes(head, F.col("pos"), lambda i, total: total)), ends.select(F.col("conv").alias("member"), "length")


def end_digests(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the members that end at each node as they stream past, sorted by node and member."""
    at, digest = None, None
    for part in rows:
        keys = part[["depth", "node"]].to_numpy(np.int64)
        members = part["member"].astype(str).to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        done = []
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            text = ",".join(members[start:end])
            if at == tuple(keys[start]):
                digest.update(b"," + text.encode())
                continue
            if at is not None:
                done.append((*at, digest.hexdigest()))
            at, digest = tuple(keys[start]), hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["depth", "node", "ends_sha256"])
    if at is not None:
        yield pd.DataFrame([(*at, digest.hexdigest())], columns=["depth", "node", "ends_sha256"])


def subtree_totals(chains: DataFrame) -> DataFrame:
    """Add up ``leaves`` and ``saved`` of every chain (``conv``) and all chains below it; ``over`` is the chain it hangs on.

    Every pass doubles the distance: a chain adds what the chains that far below
    it have gathered. Passes grow with the logarithm of the longest line of chains.
    """
    chains = materialize(chains)
    while chains.where("over IS NOT NULL").limit(1).count():
        below = chains.where("over IS NOT NULL").groupBy(F.col("over").alias("conv")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        next_over = chains.select(F.col("conv").alias("over"), F.col("over").alias("next"))
        chains = materialize(
            chains.join(below, "conv", "left").join(next_over, "over", "left").select(
                "conv", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), F.col("next").alias("over"),
            )
        )
    return chains


def branch_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for every distinct prefix of the branched conversations, down from the empty one.

    ``turns (conv_id, turn, role, text)`` are the stored conversations.
    ``branches (conv_id, base_id, head)`` says that a conversation begins with the
    first ``head`` turns of ``base_id`` (all, if it has fewer; none, if it is not
    stored) and goes on with its own turns after its first ``head``. A conversation
    without such a row is taken as stored.

    Returns ``conv_id`` (the smallest member, which with ``depth`` names the node),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (characters not stored again thanks to sharing) over the node's
    subtree, and ``ends_sha256``, a digest of the members that end there.

    Turns are ordered by ``turn``, null first, then by role and text; a null role or
    text counts as empty. Repeated rows are turns of their own. Rows without a
    ``conv_id`` are left out. No conversations give no rows.
    """
    numbered = materialize(stored_turns(turns))
    for seed in SEEDS:
        sums = prefix_sums(numbered, seed)
        prefixes, convs = branched_prefixes(sums, branches)
        nodes = prefixes.groupBy("depth", "node").agg(
            F.min("member").alias("conv"), F.count("*").alias("n_convs"), F.min("up").alias("up"), F.max("chars").alias("chars"),
            ((F.min("up") != F.max("up")) | (F.min("turn") != F.max("turn"))).alias("mixed"),
        )
        nodes = materialize(nodes)
        texts = numbered.groupBy(F.xxhash64(F.lit(seed), "role", "text")).agg((F.min(F.struct("role", "text")) != F.max(F.struct("role", "text"))).alias("mixed"))
        if not nodes.select("mixed").union(texts.select("mixed")).where("mixed").limit(1).count():
            break
    else:
        raise RuntimeError("prefixes could not be told apart by their fingerprints")

    root = convs.agg(F.min("member").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("node"), "conv", "n_convs", F.lit(None).cast("long").alias("up"), F.lit(0).alias("chars")
    )
    nodes = nodes.drop("mixed").unionByName(root)
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("up"), F.col("conv").alias("parent"))
    nodes = materialize(nodes.join(above, ["depth", "up"], "left"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    nodes = materialize(nodes)

    hangs = F.when(F.col("parent") != F.col("conv"), F.struct("parent", (F.col("depth") - 1).alias("at")))
    chains = nodes.groupBy("conv").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.max(hangs).alias("on"))
    chains = materialize(chains)
    totals = subtree_totals(chains.select("conv", "leaves", "saved", F.col("on.parent").alias("over")))
    hung = chains.where("on IS NOT NULL").select("conv", "on").join(totals.drop("over"), "conv")
    hung = hung.groupBy(F.col("on.parent").alias("conv"), F.col("on.at").alias("depth")).agg(F.sum("leaves").alias("hung_leaves"), F.sum("saved").alias("hung_saved"))
    nodes = nodes.join(hung, ["conv", "depth"], "left").select(
        *nodes.drop("leaves", "saved").columns, (-F.col("depth")).alias("up_from_end"),
        (F.col("leaves") + F.coalesce("hung_leaves", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("hung_saved", F.lit(0))).alias("saved"),
    )
    nodes = keyed_scan(materialize(nodes), ["conv"], ["up_from_end"], [scan("n_leaves", "sum", "leaves"), scan("saved_tokens", "sum", "saved")])

    ends = prefixes.where("last").select("depth", "node", "member").union(convs.where("length = 0").select(F.lit(0).cast("long"), F.lit(0).cast("long"), "member"))
    ends = ends.repartition("depth", "node").sortWithinPartitions("depth", "node", "member").mapInPandas(end_digests, "depth bigint, node bigint, ends_sha256 string")
    return nodes.join(ends, ["depth", "node"], "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
