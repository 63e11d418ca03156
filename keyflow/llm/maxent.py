"""Scores of documents under a hashed maximum-entropy language model.

The softmax over words is factored: first the class of the next word given the
three words before it, then the word within its class. Frequent words are
classes of their own, the others are classed by their last letters. The class
model sums weights of n-gram and skip features that are hashed into one table;
within a class, words keep their smoothed corpus shares. What the class model
needs from the corpus is a table of contexts and next classes, so its gradient
covers every training token and each update is one small distributed job.

Words are runs of anything but ASCII white space with A-Z lowered; every
document ends with one end token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize

CLASSES = 64
#: Classes that are one frequent word each; the first class is the end token alone.
OWN_CLASS = 40
HISTORY = 3
FEATURE_ROWS = 1 << 14
UPDATES = 12
#: Words whose counts every worker holds; the others meet their counts in a join.
COMMON_WORDS = 1 << 17
#: Tasks that work out a gradient; the context table is bounded by the classes, whatever the corpus.
GRADIENT_TASKS = 6
#: Documents turned into arrays at once.
SLICE = 512
END = b""


def tail_class(word: bytes) -> int:
    """The class of a word without one of its own."""
    return 1 + OWN_CLASS + crc32(word.rstrip(b".,;:!?")[-2:]) % (CLASSES - OWN_CLASS - 1)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def feature_rows(contexts: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each context: (contexts, features).

    With the classes a, b, c of the last, second and third last word the
    features are: none, a, ab, and the skips b, ac, bc.
    """
    a, b, c = contexts // CLASSES**2, contexts // CLASSES % CLASSES, contexts % CLASSES
    none = np.zeros_like(a)
    parts = [(0, none, none), (1, a, none), (2, a, b), (3, b, none), (4, a, c), (5, b, c)]
    return np.stack([(((k * 4099 + x) * 8209 + y) * 2654435761 >> 7) % FEATURE_ROWS for k, x, y in parts], axis=1)


def class_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    logits = sum(weights[rows] for rows in feature_rows(contexts).T)
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return logits / logits.sum(axis=1, keepdims=True)


@dataclass
class Words:
    """What workers know of the common words, and the mass of each class."""

    index: dict[bytes, int]
    classes: np.ndarray
    counts: np.ndarray
    class_mass: np.ndarray

    def codes(self, words: list[bytes]) -> np.ndarray:
        """Positions of common words; other words as -1 minus their class."""
        found = self.index.get
        return np.fromiter((i if (i := found(w)) is not None else -1 - tail_class(w) for w in words), np.int64, len(words))

    def arrays(self, texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All tokens of some documents: words, codes, classes, contexts, and where each document starts.

        Every document is led by as many end tokens as the history is long;
        those have the context -1.
        """
        words: list[bytes] = []
        starts = []
        for text in texts:
            starts.append(len(words))
            words += [END] * HISTORY
            words += words_of(text)
            words.append(END)
        codes = self.codes(words)
        classes = np.where(codes >= 0, self.classes[np.maximum(codes, 0)], -1 - codes)
        contexts = np.full(len(words), -1)
        contexts[HISTORY:] = (classes[2:-1] * CLASSES + classes[1:-2]) * CLASSES + classes[:-3]
        starts = np.array(starts, np.int64)
        contexts[(starts[:, None] + np.arange(HISTORY)).ravel()] = -1
        return words, codes, classes, contexts, starts


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, class, n)`` for every token of the column ``text``, end tokens included."""
    schema = pa.schema([("word", pa.binary()), ("class", pa.int32()), ("n", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            seen = Counter({END: part.num_rows})
            for text in part["text"]:
                seen.update(words_of(text.as_py()))
            seen += Counter()
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(map(tail_class, seen), pa.int32()), pa.array(seen.values(), pa.int64())], schema=schema)

    return texts.select("text").mapInArrow(count, "word binary, class int, n bigint").groupBy("word", "class").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame) -> Words:
    """The most frequent words, as many as workers may hold, and what is left of each class without them."""
    size = F.floor(F.log2("n") * 8)
    least, room = 1 << 20, COMMON_WORDS
    for group, n in sorted(counts.groupBy(size.alias("size")).agg(F.count("*")).collect(), reverse=True):
        if n > room:
            break
        least, room = group, room - n
    found = counts.where((size >= least) | (F.col("word") == F.lit(END))).toArrow().to_pandas()
    found = found.assign(last=found["word"] != END).sort_values(["last", "n", "word"], ascending=[True, False, True])
    words, n = list(found["word"]) or [END], found["n"].to_numpy(np.float64) if len(found) else np.zeros(1)
    classes = np.array([tail_class(w) for w in words])
    own = min(OWN_CLASS + 1, len(words))
    classes[:own] = np.arange(own)
    mass = np.full(CLASSES, 0.5)  # for a word never seen
    for k, total in counts.groupBy("class").agg(F.sum(F.col("n") + 0.5)).collect():
        mass[k] += total
    np.subtract.at(mass, [tail_class(w) for w in words[:own]] if len(found) else [], n[:own] + 0.5)
    mass[:own] += n[:own]
    return Words({w: i for i, w in enumerate(words)}, classes, n, mass)


def context_counts(texts: DataFrame, words) -> DataFrame:
    """``(cell, n)``: how often each class follows each context; ``words`` is broadcast."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), SLICE):
                _, _, classes, contexts, _ = words.value.arrays(part["text"].iloc[start : start + SLICE].tolist())
                real = contexts >= 0
                cells, n = np.unique(contexts[real] * CLASSES + classes[real], return_counts=True)
                yield pd.DataFrame({"cell": cells, "n": n})

    cells = texts.select("text").mapInPandas(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    return cells.repartition(GRADIENT_TASKS, F.floor(F.col("cell") / CLASSES))


def gradient(cells: DataFrame, weights: np.ndarray | None) -> np.ndarray:
    """Observed minus expected counts for each feature and class; only the observed ones without weights."""
    shared = cells.sparkSession.sparkContext.broadcast(weights)

    def part_sum(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURE_ROWS, CLASSES), np.float32)
        held = list(parts)
        if held:
            part = pd.concat(held)
            contexts, row = np.unique(part["cell"].to_numpy() // CLASSES, return_inverse=True)
            seen = np.zeros((len(contexts), CLASSES), np.float32)
            seen[row, part["cell"].to_numpy() % CLASSES] = part["n"].to_numpy()
            if shared.value is not None:
                seen -= seen.sum(axis=1, keepdims=True) * class_probabilities(shared.value, contexts)
            for rows in feature_rows(contexts).T:
                order = np.argsort(rows, kind="stable")
                found, starts = np.unique(rows[order], return_index=True)
                total[found] += np.add.reduceat(seen[order], starts, axis=0)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def whole_sum(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURE_ROWS * CLASSES, np.float32)
        for part in parts:
            for sums in part["sums"]:
                total += np.frombuffer(sums, np.float32)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    # The sums of a fixed number of tasks are added up before one of them goes to the driver.
    sums = cells.coalesce(GRADIENT_TASKS).mapInPandas(part_sum, "sums binary")
    total = np.frombuffer(sums.repartition(1).mapInPandas(whole_sum, "sums binary").first()["sums"], np.float32).reshape(FEATURE_ROWS, CLASSES)
    shared.destroy()
    return total


def train(cells: DataFrame) -> np.ndarray:
    """Weights after a fixed number of gradient updates, each scaled by the counts behind a weight.

    So scaled, and shared out among the features of a context, an update can't
    lower the likelihood.
    """
    weights = np.zeros((FEATURE_ROWS, CLASSES), np.float32)
    observed = gradient(cells, None)
    features = feature_rows(np.zeros(1, np.int64)).shape[1]
    for _ in range(UPDATES):
        change = gradient(cells, weights)
        weights += (change / (np.maximum(observed, observed - change) + 1) / features * 2).astype(np.float32)
    return weights


class Scorer:
    """Log probabilities of classes in context, worked out once per context and worker."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.place = np.full(CLASSES**HISTORY, -1, np.int32)
        self.table = np.empty((0, CLASSES), np.float32)

    def __call__(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        new = np.unique(contexts[self.place[contexts] < 0])
        if len(new):
            self.place[new] = len(self.table) + np.arange(len(new))
            self.table = np.concatenate([self.table, np.log10(class_probabilities(self.weights, new)).astype(np.float32)])
        return self.table[self.place[contexts], classes]


def score_documents(docs: DataFrame, train_on: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole documents, learnt from the rows for which ``train_on`` holds.

    Returns for every row: ``key``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (words by their
    smoothed shares alone) and ``score`` (the model). A null text is empty and
    has its end token only.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), (~F.coalesce(train_on, F.lit(False))).alias("held_out"))
    learnt = rows.where("not held_out")
    counts = materialize(count_words(learnt))
    all_tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = spark.sparkContext.broadcast(common_words(counts))
    weights = spark.sparkContext.broadcast(train(materialize(context_counts(learnt, words))))

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log_p = Scorer(weights.value)
        known = words.value
        log_count, log_mass = np.log10(known.counts + 0.5), np.log10(known.class_mass)
        for part in parts:
            for start in range(0, len(part), SLICE):
                own = part.iloc[start : start + SLICE]
                tokens, codes, classes, contexts, starts = known.arrays(own["text"].tolist())
                real = contexts >= 0
                common = real & (codes >= 0)
                model, count = np.zeros(len(tokens)), np.zeros(len(tokens))
                model[real] = log_p(contexts[real], classes[real]) - log_mass[classes[real]]
                count[common] = log_count[codes[common]]
                rare = np.flatnonzero(codes < 0)
                ends = np.searchsorted(rare, [*starts[1:], len(tokens)])
                yield pd.DataFrame({
                    "row": own["row"], "key": own["key"], "held_out": own["held_out"],
                    "n_tokens": np.add.reduceat(real.astype(np.int64), starts),
                    "n_known": np.add.reduceat((common & (known.counts[np.maximum(codes, 0)] > 0)).astype(np.int64), starts),
                    "counted": np.add.reduceat(count, starts), "modelled": np.add.reduceat(model, starts),
                    "rare": [[tokens[i] for i in rare[a:b]] for a, b in zip([0, *ends], ends)],
                })

    kind = rows.schema["key"].dataType.simpleString()
    sums = "n_tokens bigint, n_known bigint, counted double, modelled double"
    scored = rows.withColumn("row", F.monotonically_increasing_id()).mapInPandas(score, f"row bigint, key {kind}, held_out boolean, {sums}, rare array<binary>")
    # One row per rare token; a document's own sums ride on its first.
    first = lambda c: F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)).alias(c)
    spread = scored.select("row", "key", "held_out", "n_tokens", "n_known", "counted", "modelled", F.posexplode_outer("rare").alias("at", "word"))
    spread = spread.select("row", *map(first, ["key", "held_out", "n_tokens", "n_known", "counted", "modelled"]), "word")
    met = spread.join(counts.select("word", "n"), "word", "left")
    rare = F.when(F.col("word").isNotNull(), F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(0.0)
    total = met.groupBy("row").agg(
        F.max("key").alias(key), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count("n")).alias("n_known"), (F.sum("counted") + F.sum(rare)).alias("counted"), F.sum("modelled").alias("modelled"),
    )
    norm = float(np.log10(all_tokens + 0.5 * (kinds + 1)))
    return total.select(
        key, "held_out", "n_tokens", "n_known", F.lit(int(all_tokens)).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * norm).alias("base_score"), (F.col("counted") + F.col("modelled")).alias("score"),
    )
