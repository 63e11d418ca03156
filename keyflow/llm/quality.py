"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Each rule names a ratio of two counts and the range in which a document is
acceptable. The counts are array and string functions on the document's own
row, so nothing is shuffled, no user function runs, and a long document costs
time in proportion to its length (times a logarithm for sorting its windows).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import free_name, spaced

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = set((
    "a and are as at be by for from in is it of on or that the this to was with "
    "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich sie und von zu "
    "con del el es las lo los no por se su una y"
).split())

WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """``count / per`` must lie between ``least`` and ``most``; ``per`` None takes the count itself."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def failed(self, counts: dict[str, Column]) -> Column:
        value, base = counts[self.count], counts[self.per] if self.per else F.lit(1)
        tests = []
        if self.least is not None:
            tests.append(value < self.least * base)
        if self.most is not None:
            tests.append(value > self.most * base)
        return reduce(Column.__or__, tests, F.lit(False))


#: Documents that fail one of these carry too little or too repetitive text to learn from.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repetitive", "n_repeat_words", "n_words", most=0.5),
)

#: Ratios that prose keeps within, whatever its language.
PROSE_RULES = (
    Rule("word_length", "word_chars", "n_words", least=2.0, most=12.0),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)


def quality_counts(docs: DataFrame, text: str = "text") -> tuple[DataFrame, dict[str, Column]]:
    """Add the counts the rules use as one struct column; returns the table and the counts by name.

    A null text counts as empty. Other columns stay as they are, whatever they
    are called.

    * ``n_words``, ``word_chars``: words, and code points in them.
    * ``n_symbols``: characters of ``#*$%&|<>``.
    * ``n_stop_words``: words that are frequent function words.
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier line.
    * ``n_repeat_words``: words covered by a three-word window that occurs more than once
      (windows are compared by a 64-bit hash).
    """
    kept = [F.col(f"`{c}`") for c in docs.columns]
    parts, found, counts = (free_name(docs, n) for n in ("parts", "found", "counts"))
    flat = docs.select(*kept, F.struct(F.coalesce(F.col(text), F.lit("")).alias("text"), spaced(F.col(text)).alias("flat")).alias(parts))
    flat_text = F.col(parts)["flat"]
    split = flat.select(
        *kept,
        F.struct(
            F.col(parts)["text"].alias("text"),
            F.char_length(F.replace(flat_text, F.lit(" "), F.lit(""))).alias("word_chars"),
            F.array_remove(F.split(flat_text, " "), "").alias("words"),
        ).alias(parts),
    )
    w = F.col(parts)["words"]
    windows = F.when(
        F.size(w) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))),
    )
    windowed = split.select(*kept, parts, windows.alias(found))
    s = F.col(found)
    # Sorting is only needed where some window occurs twice.
    repeated = F.when(
        F.size(F.array_distinct(s)) < F.size(s),
        F.sort_array(F.arrays_zip(s.alias("hash"), F.sequence(F.lit(0), F.size(s) - 1).alias("at"))),
    )
    ordered = windowed.select(*kept, parts, repeated.alias(found))
    again = F.transform(
        s,
        lambda x, k: F.when((x["hash"] == F.get(s, k - 1)["hash"]) | (x["hash"] == F.get(s, k + 1)["hash"]), x["at"]),
    )
    starts = ordered.select(*kept, parts, F.sort_array(F.array_compact(again)).alias(found))
    covered = F.aggregate(
        F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    text_ = F.col(parts)["text"]
    lines = F.filter(F.split(text_, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lined = starts.select(*kept, parts, found, lines.alias(counts))
    stop_words = F.filter(w, lambda word: word.isin([*STOP_WORDS, *(x.capitalize() for x in STOP_WORDS)]))
    named = {
        "n_words": F.size(w),
        "word_chars": F.col(parts)["word_chars"],
        "n_symbols": F.char_length(F.regexp_replace(text_, r"[^#*$%&|<>]+", "")),
        "n_stop_words": F.size(stop_words),
        "n_lines": F.size(F.col(counts)),
        "n_dup_lines": F.size(F.col(counts)) - F.size(F.array_distinct(F.col(counts))),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    counted = lined.select(*kept, F.struct(*(c.cast("long").alias(n) for n, c in named.items())).alias(counts))
    return counted, {n: F.col(counts)[n] for n in named}


def failed_rules(counts: dict[str, Column], rules: tuple[Rule, ...]) -> Column:
    """Compile a threshold table into one expression: the names of the rules a row fails."""
    return F.array_compact(F.array(*(F.when(rule.failed(counts), F.lit(rule.name)) for rule in rules)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PROSE_RULES, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with the columns they came with."""
    counted, counts = quality_counts(docs, text)
    # A generator, as a filter would be pushed below the counts and work them out again.
    passed = F.explode(F.when(F.size(failed_rules(counts, rules)) == 0, F.array(F.lit(True))))
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return counted.select(*kept, passed.alias(free_name(docs, "passed"))).select(*kept)


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its counts, the rules it fails, and whether it stays."""
    counted, counts = quality_counts(docs.select(key, text), text)
    return counted.select(
        key,
        *(counts[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (F.size(failed_rules(counts, BASE_RULES)) > 0).alias("base_failed"),
        (F.size(failed_rules(counts, BASE_RULES + PROSE_RULES)) == 0).alias("kept"),
        *(counts[n].alias(n) for n in ("n_lines", "n_stop_words")),
        failed_rules(counts, BASE_RULES + PROSE_RULES).alias("failed_rules"),
    )
