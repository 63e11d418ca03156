"""Token counts of fields and sections from one encoding of the whole document.

Byte-level tokens cover a text without gaps, so their lengths give each token's
span. Sections are character spans of the same text. A token that crosses a
boundary belongs to the section that holds its first character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import free_name

#: How byte-level vocabularies of this family cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What counts as white space there.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: The library can't match a very long run of white space under that pattern.
LONG_SPACE = re.compile(SPACE + "{1000,}")


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's text, one that takes white space as one piece, and the bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    size = np.zeros(max(table.values()) + 1, np.int64)
    size[list(table.values())] = [len(token) for token in table]
    encoder, spaces = (tiktoken.Encoding("file", pat_str=p, mergeable_ranks=table, special_tokens={}) for p in (SPLIT, r"\s+"))
    return encoder, spaces, size


def encode(text: str, encoder: tiktoken.Encoding, spaces: tiktoken.Encoding) -> list[int]:
    """The ids of a whole text. Long white space is cut out where the pattern does it: before its last character if more text follows."""
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[done : run.start()]) + spaces.encode_ordinary(text[run.start() : end])
        done = end
    return ids + encoder.encode_ordinary(text[done:])


def token_starts(text: str, ranks: str) -> np.ndarray:
    """The character at which each token starts; a token may start within one, which then counts."""
    encoder, spaces, size = encoding(ranks)
    ids = np.array(encode(text, encoder, spaces), np.int64)
    at = np.cumsum(size[ids]) - size[ids]
    if text.isascii():
        return at
    leads = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    return np.cumsum(leads)[at] - 1


def line_sections(text: Column) -> Column:
    """The lines of a text as sections: an array of (start, end), the line break with its line."""

    def line_spans(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            at = [np.cumsum([0, *(len(line) + 1 for line in (body or "").split("\n"))]) for body in part]
            yield pd.DataFrame({"start": [a[:-1] for a in at], "end": [a[1:] for a in at]})

    spans = F.pandas_udf(line_spans, "start array<int>, end array<int>")(text)
    return F.arrays_zip(spans["start"], spans["end"]).cast("array<struct<start:int,end:int>>")


def attribute_tokens(docs: DataFrame, ranks: str, sections: str, text: str = "text", counts: str = "section_tokens") -> DataFrame:
    """Add the number of tokens of each section, in the order of the array column ``sections``.

    A section is a struct with ``start`` and ``end`` in characters, the end
    excluded. Sections that cover the text without overlap share out all its
    tokens; where they overlap, a token counts in each. A null text has no
    tokens and null sections have no counts.
    """

    def count(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, starts, ends in parts:
            out = []
            for body, start, end in zip(texts, starts, ends):
                if start is None:
                    out.append(None)
                    continue
                at = token_starts(body or "", ranks)
                out.append(np.searchsorted(at, end) - np.searchsorted(at, start))
            yield pd.Series(out)

    column = F.pandas_udf(count, "array<bigint>")(text, F.col(sections)["start"], F.col(sections)["end"])
    return docs.withColumn(counts, column)


def section_counts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for every line of every document, with its characters and tokens: ``key, section, start, end, n_tokens``."""
    spans, counts = free_name(docs, "sections"), free_name(docs, "section_tokens")
    counted = attribute_tokens(docs.withColumn(spans, line_sections(F.col(text))), ranks, spans, text, counts)
    return counted.select(key, F.posexplode(F.arrays_zip(spans, counts)).alias("section", "s")).select(
        key, "section", F.col("s")[spans]["start"].alias("start"), F.col("s")[spans]["end"].alias("end"), F.col("s")[counts].alias("n_tokens")
    )
