"""Text expressions: the three tokenisers and normalisers of actions and terms.

All of them are built-in Spark expressions and run inside generated code,
except ``normalize_term``, which needs Unicode NFKC and is an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a maximal run of ASCII letters, digits and underscore; anything else separates.
ASCII_WORD = r"[A-Za-z0-9_]+"
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (all six ASCII white-space characters)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def normalize_action(c: Column | str = "action") -> Column:
    """Action as compared by every job: trimmed and lower-cased ('Search ' -> 'search')."""
    return F.lower(strip_ws(c))


def word_tokens(c: Column | str, lower: bool = True) -> Column:
    """Array of ASCII word tokens; no empty tokens. 'déjà' gives ['d', 'j']."""
    found = F.regexp_extract_all(_col(c), F.lit(ASCII_WORD), 0)
    # Lowered afterwards: lowering may turn other letters into ASCII ones.
    return F.transform(found, F.lower) if lower else found


def whitespace_tokens(c: Column | str) -> Column:
    """Split at every single white-space character after dropping trailing white space.

    Leading or repeated white space gives empty tokens ('a  b ' -> ['a', '', 'b']);
    an empty line gives one empty token and an all-white-space line gives none.
    """
    col = _col(c)
    stripped = F.regexp_replace(col, r"\s+\z", "")
    return F.when(col.rlike(r"^\s+\z"), F.array().cast("array<string>")).otherwise(F.split(stripped, WHITESPACE, -1))


def term_normalizer():
    """Build the per-value normaliser once (the setup a task does before its first batch)."""
    nfkc = unicodedata.normalize

    def one(v: str) -> str:
        return " ".join(nfkc("NFKC", v).lower().split())

    return one


@F.pandas_udf(StringType())
def normalize_term(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """NFKC, Unicode lower case, trim and collapse inner white space runs to one space.

    An iterator pandas UDF: the normaliser is built once per task and then
    applied to Arrow batches.
    """
    one = term_normalizer()
    for s in batches:
        yield s.map(one, na_action="ignore")
