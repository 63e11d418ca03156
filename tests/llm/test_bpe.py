"""Token ids and decoded text against the tokenizers library, on made-up text."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyflow.llm.bpe import Decoder, Encoder, decode_documents, encode_documents
from keyflow.llm.jobs import vocabulary

SPEC = vocabulary("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
OWN, BACK = Encoder(SPEC), Decoder(SPEC)
BITS = ["the", "ing", "a", "é", "É", "Σ", "İ", "'s", "'LL", "́", "²", "9", "　", "\x1c", "\x85", "💑", "<|endoftext|>", "<|", "\r\n", " ", "가"]


def same(text):
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    ids = OWN.encode(text)
    assert ids.tolist() == want
    assert BACK.decode(ids) == LIBRARY.decode(want, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(st.characters(exclude_categories=("Cs", "Cn")), max_size=40), st.lists(st.sampled_from(BITS), max_size=15).map("".join)))
def test_short_texts(text):
    same(text)


@pytest.mark.parametrize("bits", [list("abcdeinrst"), ["the", "ing", "tion", "a", "er", "ss", "haha"], ["é", "!", "?!", "..."], ["a"]])
def test_words_longer_than_the_window(bits):
    same("".join(random.Random(5).choices(bits, k=4000)))


def test_stream_emits_before_the_end():
    fed = []
    stream = OWN.stream(fed.append(b) or b for b in b"abcdefgh" * 1000)
    next(stream)
    assert len(fed) < 1000


def test_tables(spark):
    rows = [(1, None), (2, ""), (3, "Hello there, hello."), (3, "Hello there, hello."), (None, "x" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = decode_documents(encode_documents(docs, SPEC), SPEC).collect()
    assert [list(r["token_ids"]) for r in got] == [LIBRARY.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    assert [r["decoded"] for r in got] == [LIBRARY.decode(r["token_ids"], skip_special_tokens=False) for r in got]
    assert encode_documents(docs.limit(0), SPEC).count() == 0
