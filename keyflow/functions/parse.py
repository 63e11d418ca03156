"""Parsing and decoding expressions: 'key,epoch_ms' lines, UTF-8 bytes, JSON objects.

Everything here but ``json_fields`` is a built-in Spark expression; bad input
gives nulls or a false flag, never an error.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

# Optionally signed run of ASCII digits, nothing else (no spaces, no decimals).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Largest epoch-millisecond value whose microseconds still fit in 64 bits.
MAX_EPOCH_MS = 9_223_372_036_854_775


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_key_epoch(line: Column | str) -> Column:
    """Parse 'key,epoch_ms[,...]' into struct(ok, key, ts_ms, event_ts).

    The line is split at commas and parses when it has at least two fields and
    the second is an optionally signed ASCII-digit integer within 64 bits.
    Nothing is trimmed; the key keeps its case and may be empty; further fields
    are ignored. When the line does not parse, key, ts_ms and event_ts are null.
    """
    parts = F.split(_col(line), ",", -1)
    second = F.try_element_at(parts, F.lit(2))
    ts_ms = F.when(second.rlike(SIGNED_DIGITS), second.try_cast("bigint"))
    ok = (F.size(parts) >= 2) & ts_ms.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    event_ts = F.when(ok & ts_ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ts_ms))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.element_at(parts, 1)).alias("key"),
        F.when(ok, ts_ms).alias("ts_ms"),
        event_ts.alias("event_ts"),
    )


def utf8_text(b: Column | str) -> Column:
    """Bytes decoded as UTF-8; null for null bytes and for bytes that are not valid UTF-8."""
    col = _col(b)
    return F.when(F.is_valid_utf8(col), col.cast("string"))


def bad_utf8(*cols: Column | str) -> Column:
    """True when any of the (non-null) byte columns is not valid UTF-8."""
    flags = [F.coalesce(~F.is_valid_utf8(_col(c)), F.lit(False)) for c in cols]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def json_object(text: Column | str) -> Column:
    """The text parsed as a VARIANT when it holds exactly one JSON object, else null.

    Only white space may surround the object. ``try_parse_json`` alone
    ignores anything after the first value, so the text is parsed inside
    ``[...]`` and must give exactly one element: trailing content then either
    breaks the array or adds elements. Such text could only pass by putting
    ``]`` right after its first value; that text in turn breaks the wrapper
    ``{"k": ...}``, so when the text contains ``]`` that parse must succeed
    too. Repeated field names resolve to the last occurrence when
    ``spark.sql.variant.allowDuplicateKeys`` is on (``build_session`` turns it on).
    """
    col = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    single_object = first.isNotNull() & second.isNull() & col.rlike(r"^\s*\{")
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), col, F.lit("}"))).isNotNull()
    return F.when(single_object & (~col.contains("]") | in_object), first)


def variant_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', ...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string_field(v: Column, name: str) -> Column:
    """Field ``name`` of a parsed object when it is a JSON string, else null."""
    path = f"$.{name}"
    return F.when(variant_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_int_field(v: Column, name: str) -> Column:
    """Field ``name`` of a parsed object when it is a JSON integer within 64 bits, else null."""
    path = f"$.{name}"
    return F.when(variant_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


# A JSON string, or white space outside of one.
STRING_OR_SPACE = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+')
# What stands between names and values.
BETWEEN = re.compile(r"[ \t\n\r]*[,:]?[ \t\n\r]*")
# Numbers are only skipped, so their size doesn't matter.
VALUES = json.JSONDecoder(strict=False, parse_int=str, parse_float=str)


def object_fields(text: str) -> dict[str, str | None]:
    """The top-level fields of a JSON object: strings as text, other values as written without white space."""
    clean = lambda s: s.encode("utf-8", "replace").decode()  # half a surrogate pair is no character
    skip = lambda at: BETWEEN.match(text, at).end()
    fields: dict[str, str | None] = {}
    at = skip(text.index("{") + 1)
    while text[at] != "}":
        name, at = scanstring(text, at + 1, False)
        start = skip(at)
        value, at = VALUES.raw_decode(text, start)
        if text[start] != '"' and value is not None:
            value = STRING_OR_SPACE.sub(lambda m: m[1] or "", text[start:at])
        fields[clean(name)] = None if value is None else clean(value)
        at = skip(at)
    return fields


@F.pandas_udf(MapType(StringType(), StringType()))
def json_fields(objects: pd.Series) -> pd.Series:
    """Top-level fields of texts that hold one JSON object each (see ``object_fields``); null for null.

    Spark's own readers write numbers anew and sort the fields of nested objects.
    """
    return objects.map(object_fields, na_action="ignore")
