"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (shares as they are). The exponent is found by bisection
against a target: the entropy of the weights, or the most often any source may
be repeated. The weights then become a token budget per source, which is filled
with blocks of its documents: whole passes over them, each in an order of its
own, and a part of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import free_name, words
from keyflow.session import materialize

#: Blocks a source is cut into, at most; budgets are met to within one block.
BLOCKS = 1024
#: Exponents tried in one pass over the table of sources.
PROBES = 15
PASSES = 8


def source_exponent(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent whose weights just keep to ``max_repeats``, or just reach ``entropy`` (in nats).

    ``sources`` has one row per source with its ``share`` of the tokens. Both
    measures fall as the exponent rises, so it is bisected; the sources stay in
    their table and each pass returns one number per exponent tried. If none
    meets the target, the nearest end (0 or 1) is returned.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    share = F.when(F.col("share") > 0, F.col("share"))

    def excess(a: float) -> Column:
        if entropy is None:
            return (1 - a) * (F.log(F.max(share)) - F.log(F.min(share))) - F.log(F.lit(float(max_repeats)))
        p = F.pow(share, F.lit(a))
        return F.log(F.sum(p)) - a * F.sum(p * F.log(share)) / F.sum(p) - entropy

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) / (PROBES + 1) * k for k in range(1, PROBES + 1)]
        over = [a for a, x in zip(tried, sources.agg(*map(excess, tried)).first()) if (x or 0) > 0]
        low, high = max([low, *over]), min([high, *(a for a in tried if a not in over)])
    return high if entropy is None else low


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Draw documents so that sources meet their weights; a row for every time a document is drawn.

    Adds ``epoch`` (which pass over its source drew the row, from 0) and
    ``mix_order`` (0 to 1; sorting by it interleaves the sources by weight).
    Tokens are words. ``budget`` is the number of tokens to draw; without it,
    it is the least for which every document is drawn once or more, so the
    source with the largest share is read once and others are repeated.
    Nulls in ``source`` are a source of their own, and one without any word is
    read once.
    """
    epoch, order = free_name(docs, "epoch"), free_name(docs, "mix_order")
    rows = docs.select(
        F.col(source).alias("source"),
        F.pmod(F.xxhash64(key, text, F.lit(seed)), F.lit(BLOCKS)).alias("block"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
    )
    blocks = materialize(
        rows.select("source", "block", F.size(words(F.col(f"row.`{text}`"))).alias("n")).groupBy("source", "block").agg(F.sum("n").alias("tokens"))
    )
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("all_tokens"))
    total = sizes.agg(F.sum("all_tokens")).first()[0] or 1
    sizes = materialize(sizes.withColumn("share", F.col("all_tokens") / total))
    exponent = source_exponent(sizes, max_repeats if entropy is None else None, entropy)
    weight = F.pow("share", F.lit(exponent))
    norm, most = sizes.where("share > 0").agg(F.sum(weight), F.max("share")).first()
    scale = budget / total / norm if budget is not None and norm else (most or 1.0) ** (1 - exponent)
    # How often a source is read: its weight's budget over its own tokens.
    repeats = F.when(F.col("share") > 0, scale * weight / F.col("share")).otherwise(1.0)
    # The source that is read exactly once may come out a rounding error above that.
    plan = sizes.select(F.col("source").alias("of"), F.greatest("all_tokens", F.lit(1)).alias("all_tokens"), F.round(repeats, 9).alias("repeats"))
    shuffled = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    draws = (
        blocks.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where("repeats > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
        .withColumn("at", F.col("epoch") + (F.sum("tokens").over(shuffled) - F.col("tokens")) / F.col("all_tokens"))
        .where("at < repeats or (epoch = 0 and repeats >= 1)")  # blocks without words may come at the very end
        .select("of", F.col("block").alias("part"), "epoch", (F.col("at") / F.col("repeats")).alias("at"), (F.col("tokens") / F.col("all_tokens") / F.col("repeats")).alias("width"))
    )
    drawn = rows.join(draws, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
    inside = F.pmod(F.xxhash64(f"row.`{key}`", "epoch", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return drawn.select("row.*", F.col("epoch").alias(epoch), (F.col("at") + F.col("width") * inside).alias(order))
