"""Byte-level BPE against the public tokenizer library, and back to the text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.byte_bpe import BytePairCoder, PerfectHash, decode_ids, encode_texts, multilingual_ranks

from tests.llm import samples

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def coders():
    ranks = multilingual_ranks(os.environ["TOKENIZER_DIR"])
    return BytePairCoder(ranks).prepared(), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks


def ids_of(own: bytes) -> list[int]:
    return [int.from_bytes(own[i : i + 4], "little") for i in range(0, len(own), 4)]


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(5000)]
    table = PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(5000))
    assert table.slot(b"x") == -1 and PerfectHash([]).slot(b"x") == -1 and PerfectHash([b"a"]).slot(b"a") == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(" \t\n\r\x1c\x85  ab'sTé1²$<|>中\U0001f600") | st.characters(exclude_categories=["Cs", "Cn"])))
def test_equals_library(coders, text):
    own, library, _ = coders
    assert ids_of(own.texts.ids(text)) == library.encode_ordinary(text)


def test_texts_and_back(spark, coders):
    rng = random.Random(2)
    texts = [*samples.ODD_TEXTS, "<|endoftext|> it's  a\n  b ", *(samples.prose(rng, 200) for _ in range(20))]
    _, library, ranks = coders
    docs = samples.documents(spark, texts, extra="decoded_before")
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    for row in rows:
        assert ids_of(row.ids) == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_existing_columns_of_these_names_are_replaced(spark, coders):
    docs = samples.documents(spark, ["a b", None], extra="ids").selectExpr("*", "1 AS decoded")
    encoded = decode_ids(encode_texts(docs, coders[2]), coders[2])
    assert encoded.columns == ["doc_id", "text", "ids", "decoded"]
    assert [bytes(r.decoded) for r in encoded.orderBy("doc_id").collect()] == [b"a b", b""]
