"""Conversations rebuilt from messages that quote each other.

A reply holds the text it answers behind quote marks. Taking one mark off gives
back the earlier message, with what that one quoted in turn. Both the whole of
it and its single lines are hashed after normalisation and joined to the first
message that said the same, and the one with the most matches is the parent. Only
where no message of the nearest level is known are the deeper levels looked up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.joins import checked_broadcast
from keyflow.operators.ordered import keyed_scan, scan
from keyflow.session import materialize, materialize_and_free

MARKS = re.compile(r"^((?:[ \t]*>)*)(.*)$", re.S)
#: A line that introduces a quotation.
INTRODUCTION = re.compile(r"^\s*(on|am|le|el)\b.{0,200}(wrote|schrieb|a écrit|escribió)\s*:\s*$", re.I)
#: A match of the whole quoted text outweighs any number of single lines.
WHOLE = 1 << 20
#: Messages parsed before their results leave the worker.
SLICE = 256


def quote_levels(text: str | None) -> list[tuple[int, str]]:
    """The lines of a message with their quote level; introductions and empty lines at the top level's edge stay out."""
    out = []
    for line in (text or "").split("\n"):
        marks, said = MARKS.match(line).groups()
        if not INTRODUCTION.match(said):
            out.append((marks.count(">"), said.removeprefix(" ") if marks else said))
    return out


def line_hash(level: int, said: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(said.lower().split()).encode(), level)


def passages(lines: list[tuple[int, str]], levels: range) -> dict[int, list[int]]:
    """What is said at each of the quote ``levels`` that the lines have, as hashes.

    They start with the hash of the whole, then have one for each line of the
    level. The whole is a text with what it quotes itself; older quotations are
    often cut and don't count.
    """
    seen = defaultdict(list)
    for level, said in lines:
        if (level in levels or level - 1 in levels) and said.strip():
            h = line_hash(0, said)
            seen[level].append((0, h))
            seen[level - 1].append((1, h))

    def hashes(level: int) -> list[int]:
        whole = xxhash.xxh3_64_intdigest(repr(seen[level]).encode(), 1) - (1 << 63)
        return [whole, *dict.fromkeys(h - (1 << 63) for below, h in seen[level] if not below)]

    return {level: hashes(level) for level in levels if level in seen}


def parse(text: str | None) -> dict:
    """A message's own text, hashes of what it says and what it quotes, and whether that quotes something in turn."""
    lines = quote_levels(text)
    own = "\n".join(said for level, said in lines if not level).strip()
    near = passages(lines, range(2))
    return {"own": own, "said": near.get(0, [0]), "quoted": near.get(1, [0]), "nested": any(level > 1 and said.strip() for level, said in lines)}


def older_passages(text: str | None) -> list[list[int]]:
    """The hashes of each deeper level of quotation, nearest first."""
    lines = quote_levels(text)
    return list(passages(lines, range(2, 1 + max((level for level, _ in lines), default=0))).values())


def first_ancestors(parents: DataFrame) -> DataFrame:
    """The start of the chain that each row of ``parents (id, parent_id)`` belongs to: ``(id, ancestor)``.

    Each pass replaces a message's ancestor by that one's own, which doubles
    the distance, so passes grow with the logarithm of the longest chain.
    Messages that have reached the start take no part in later passes. Every
    pass is written to the shared folder. ``parents`` must not hold a circle.
    """
    reached = parents.select("id", F.col("parent_id").alias("ancestor"), F.lit(False).alias("done"))
    while not reached.where("NOT done").isEmpty():
        ahead = reached.select(F.col("id").alias("at"), F.col("ancestor").alias("next"), F.col("done").alias("last"))
        moved = reached.where("NOT done").join(ahead, F.col("ancestor") == F.col("at"), "left").select(
            "id", F.coalesce("next", "ancestor").alias("ancestor"), F.coalesce("last", F.lit(True)).alias("done")
        )
        reached = materialize(reached.where("done").union(moved))
    return reached.drop("done")


def link_conversations(messages: DataFrame, key: str = "msg_id", sent: str = "sent_at", text: str = "text") -> DataFrame:
    """Every message in its conversation: ``conversation_id, position, key, parent_id, text``, the text without quotes.

    ``key`` is a whole number and unique; ``sent`` orders messages. A parent was
    always sent before its reply. A conversation's id is the key of the message
    that started it and positions run from 1 by time, so replies follow what
    they answer.
    Where several messages said the same, the first is taken for the source. If
    the message answered is missing, the nearest one quoted in it is the parent.
    Null texts are empty; messages that quote nothing known start a conversation.
    Rows with a null key can't be named in the result and are left out.

    Quotations of quotations make up most of long conversations, so they are not
    stored: ``messages`` is read once more for the few whose nearest level is
    unknown, and must give the same rows again.
    """
    messages = messages.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(sent).alias("sent"), F.col(text).alias("text"))

    def read(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), SLICE):
                yield pd.DataFrame([parse(t) for t in part.iloc[start : start + SLICE]], columns=["own", "said", "quoted", "nested"])

    def read_older(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            for start in range(0, len(part), SLICE):
                yield pd.Series([older_passages(t) for t in part.iloc[start : start + SLICE]], dtype=object)

    parsed = F.pandas_udf(read, "own string, said array<bigint>, quoted array<bigint>, nested boolean")("text")
    rows = materialize_and_free(messages.select("id", "sent", parsed.alias("p")).select("id", "sent", "p.*"))
    hashes = lambda of, levels: (
        of.select("id", "sent", F.posexplode(levels).alias("depth", "level")).select("id", "sent", "depth", F.posexplode("level").alias("at", "hash")).where("hash != 0")
    )
    source = materialize_and_free(hashes(rows, F.array("said")).groupBy((F.col("at") == 0).alias("whole"), "hash").agg(F.min(F.struct("sent", "id")).alias("first")))

    def parents(quotes: DataFrame) -> DataFrame:
        return (
            quotes.withColumn("whole", F.col("at") == 0)
            .join(source, ["whole", "hash"])
            .where(F.col("first.sent") < F.col("sent"))
            .groupBy("id", "depth", "first").agg(F.sum(F.when(F.col("whole"), WHOLE).otherwise(1)).alias("weight"))
            .groupBy("id").agg(F.max(F.struct(-F.col("depth"), "weight", "first")).alias("best"))
            .select("id", F.col("best.first.id").alias("parent_id"))
        )

    nearest = materialize_and_free(parents(hashes(rows, F.array("quoted"))))
    orphans = materialize_and_free(rows.where("nested").select("id").join(nearest, "id", "left_anti"))
    older = messages.join(checked_broadcast(orphans), "id", "left_semi").select("id", "sent", F.pandas_udf(read_older, "array<array<bigint>>")("text").alias("older"))
    votes = materialize_and_free(nearest.union(parents(hashes(older, "older"))))
    linked = rows.select("id", "sent", "own").join(votes, "id", "left").join(first_ancestors(votes), "id", "left")
    linked = materialize_and_free(linked.withColumn("conversation_id", F.coalesce("ancestor", "id")))
    placed = keyed_scan(linked, ["conversation_id"], ["sent", "id"], [scan("position", "count")])
    return placed.select("conversation_id", "position", F.col("id").alias(key), "parent_id", F.col("own").alias(text))
