"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

A merge list bounds how far the text to the right can change a token: its
lookahead. A long run of letters is therefore merged in windows, and a token is
emitted as soon as the lookahead behind it has been read, so memory does not
grow with the run. Decoding feeds the tokens' bytes through an incremental
UTF-8 decoder, which holds at most one unfinished character.

The vocabulary is a ``tokenizer.json`` file of a word-end or byte-level BPE
without training or model code: the file's text is shipped to the workers.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces of text a worker remembers before it starts anew.
MEMO = 1 << 17
#: Longer pieces are not remembered.
MEMO_CHARS = 64
#: Symbols merged at once beyond the lookahead.
WINDOW = 256
#: Characters of a document, at least, that are split into pieces at once.
SLICE = 1 << 16
#: Documents turned into one array of results, so that a batch of rows needn't be held twice.
SLICE_ROWS = 256
#: Tokens decoded at once.
DECODE_SLICE = 1 << 14
#: Ranks behind every merge.
NO_MERGE = 1 << 62


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes for
    the characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols behind a token that must be read before no later text can change it.

    A merge of (u, v) fails only if an earlier merge takes v, or a part at the
    right edge of v while v is being built, together with what follows. That
    merge may itself depend on text further right, but only on still earlier
    merges, so one pass in merge order finds the longest chain.
    """
    beyond: dict[str, int] = {}  # of a token as it is built: how far its making can depend on text behind it
    taken: dict[str, int] = {}  # of a left part: how far the merges that take it reach behind it
    for u, v in merges:
        depends = max(taken.get(v, 0), beyond.get(v, 0))
        beyond[u + v] = max(beyond.get(u + v, 0), depends)
        taken[u] = max(taken.get(u, 0), len(v.removesuffix("</w>")) + depends)
    return max([0, *beyond.values(), *taken.values()])


class Encoder:
    """Text to token ids under one vocabulary.

    Characters are letters or numbers as in Python's own Unicode version.
    """

    def __init__(self, spec: str):
        file = json.loads(spec)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # A merge's rank and its token in one number, so that the least is the earliest.
        self.merges = {(self.ids[a], self.ids[b]): rank << 32 | self.ids[a + b] for rank, (a, b) in enumerate(pairs)}
        self.lookahead = sufficient_lookahead(pairs)
        self.widths = {i: len(t.removesuffix("</w>")) for t, i in self.ids.items()}
        self.held = self.lookahead + max(self.widths.values()) + WINDOW
        letters = byte_letters()
        self.first = [self.ids[c] for c in letters]
        end = model.get("end_of_word_suffix") or ""
        self.last = [self.ids[c + end] for c in letters]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.pieces_pattern, self.normalise = _split_rules(file)
        self.memo: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply the merge list to a list of symbols in place, earliest merge first, from the left."""
        merge = self.merges.get
        found = [merge(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while found and (best := min(found)) != NO_MERGE:
            i = found.index(best)
            symbols[i : i + 2] = [best & 0xFFFFFFFF]
            del found[i]
            if i:
                found[i - 1] = merge((symbols[i - 1], symbols[i]), NO_MERGE)
            if i < len(found):
                found[i] = merge((symbols[i], symbols[i + 1]), NO_MERGE)
        return symbols

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Token ids of one word's bytes, each as soon as it is stable.

        At most the lookahead, the longest token and a window are held.
        """
        waiting: list[int] = []
        for byte in data:
            waiting.append(byte)
            if len(waiting) > self.held:
                used = 0
                for token in self.merged([self.first[b] for b in waiting]):
                    size = self.widths[token]
                    if used + size + self.lookahead >= len(waiting):
                        break
                    used += size
                    yield token
                del waiting[:used]
        yield from self.ending(waiting)

    def ending(self, data: Sequence[int]) -> list[int]:
        """Token ids of the last bytes of a word."""
        return self.merged([*map(self.first.__getitem__, data[:-1]), *map(self.last.__getitem__, data[-1:])])

    def word(self, word: str) -> bytes:
        """Ids of one word, as 32-bit integers."""
        found = self.words.get(word)
        if found is None:
            data = word.encode()
            short = len(data) <= self.held  # nothing is stable before its end
            found = array("i", self.ending(data) if short else self.stream(data)).tobytes()
            if len(word) <= MEMO_CHARS:
                if len(self.words) >= MEMO:
                    self.words.clear()
                self.words[word] = found
        return found

    def piece(self, piece: str) -> bytes:
        """Ids of text between two spaces, as 32-bit integers."""
        found = b"".join(map(self.word, self.pieces_pattern.findall(self.normalise(piece))))
        if len(piece) <= MEMO_CHARS:
            if len(self.memo) >= MEMO:
                self.memo.clear()
            self.memo[piece] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; strings of special tokens become those tokens."""
        out: list[bytes] = []
        start = 0
        for special in self.special_pattern.finditer(text or ""):
            self._plain(text[start : special.start()], out)
            out.append(np.int32(self.special[special[0]]).tobytes())
            start = special.end()
        self._plain((text or "")[start:], out)
        return np.frombuffer(b"".join(out), np.int32)

    def _plain(self, text: str, out: list[bytes]) -> None:
        memo, start = self.memo, 0
        while start < len(text):
            end = text.find(" ", start + SLICE)
            end = len(text) if end < 0 else end
            for piece in text[start:end].replace("\n", " ").split(" "):
                found = memo.get(piece)
                out.append(self.piece(piece) if found is None else found)
            start = end


@lru_cache(maxsize=2)
def characters(kind: str) -> str:
    """The ranges of all characters of a general category, to stand inside a character class."""
    codes = np.array([c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == kind])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _split_rules(file: dict):
    """The word pattern and the normaliser the file asks for; other forms are refused."""
    steps = (file.get("normalizer") or {}).get("normalizers", [])
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or steps[1]["content"] != " ":
        raise ValueError("the vocabulary's normaliser must be NFC, white space to spaces, lower case")
    split = file["pre_tokenizer"]["pretokenizers"][0]
    if split["type"] != "Split" or not split["invert"] or split["behavior"] != "Removed":
        raise ValueError("the vocabulary must name the words it keeps by a pattern")
    # White space as Unicode has it; the separators from 28 to 31 are not part of it.
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    named = split["pattern"]["Regex"].replace(r"\s", space)
    for kind in "LN":
        named = named.replace(rf"\p{{{kind}}}", characters(kind))
    pattern = re.compile(named)

    def normalise(piece: str) -> str:
        if piece.isascii():
            return piece.lower()
        # Capital sigma is lowered alike everywhere, also at a word's end.
        return unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()

    return pattern, normalise


class Decoder:
    """Token ids to text, a slice at a time.

    A vocabulary with a byte-level decoder gives back the bytes of the text;
    one without a decoder gives its tokens' own strings with spaces between.
    """

    def __init__(self, spec: str):
        file = json.loads(spec)
        tokens = {i: t for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
        special = {t["id"] for t in file["added_tokens"]}
        self.between = b"" if file.get("decoder") else b" "
        byte = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        self.bytes = [
            tokens[i].encode() if self.between or i in special else b"".join(byte[c] for c in tokens[i]) for i in range(max(tokens) + 1)
        ]

    def stream(self, ids: np.ndarray) -> Iterator[str]:
        """Text as far as its characters are complete; bytes that form none become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), DECODE_SLICE):
            part = self.between.join(map(self.bytes.__getitem__, ids[start : start + DECODE_SLICE].tolist()))
            yield state.decode(self.between + part if start else part)
        yield state.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.stream(ids))


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    return Encoder(spec)


@lru_cache(maxsize=2)
def decoder(spec: str) -> Decoder:
    return Decoder(spec)


def slices(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in parts:
        for start in range(0, max(1, len(part)), SLICE_ROWS):
            yield part.slice(start, SLICE_ROWS)


def token_ids(text: Column | str, spec: str) -> Column:
    """The ids of a text as an array of integers; none for a null or empty text."""

    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(spec)
        for part in slices(parts):
            ids = [own.encode(t.as_py()) for t in part]
            offsets = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return F.arrow_udf(encode, "array<int>")(text)


def decoded_text(ids: Column | str, spec: str) -> Column:
    """The text of an array of token ids; a null array gives an empty text."""

    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = decoder(spec)
        for part in slices(parts):
            yield pa.array([own.decode(np.asarray(x.values) if x.is_valid else np.empty(0, np.int32)) for x in part], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, spec: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The table with the token ids of ``text`` in the column ``ids`` (replaced if it exists)."""
    return docs.withColumn(ids, token_ids(text, spec))


def decode_documents(encoded: DataFrame, spec: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """The table with the text of the token ids in the column ``text`` (replaced if it exists)."""
    return encoded.withColumn(text, decoded_text(ids, spec))
