"""Token files against the tokenizers library, and blocks against their input."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logloom.llm import pieces
from logloom.llm.token_files import library_tokenizer, pack_block, read_blocks, read_token_files, write_token_files

from tests.llm import samples


@pytest.fixture(scope="module")
def description():
    return library_tokenizer(os.environ["TOKENIZER_DIR"])


def test_blocks(tmp_path):
    rng = np.random.default_rng(4)
    ids = [rng.integers(0, 2**32 - 1 if i % 2 else 300, n, dtype="<u4").tobytes() for i, n in enumerate([0, 1, 3, 70_000, 4, 900])]
    path = tmp_path / "x.ids"
    path.write_bytes(pack_block([None, -1, 2**60, 3, 3, 4], ids) + pack_block([9], [b""]))
    with path.open("rb") as stream:
        assert list(read_blocks(stream)) == [([None, -1, 2**60, 3, 3, 4], ids), ([9], [b""])]


def test_ascii_is_split_like_other_text():
    rng = random.Random(5)
    texts = ["".join(rng.choices([*map(chr, range(128)), "'ll", " a", "1", "\n", " "], k=12)) for _ in range(20_000)]
    assert all(pieces._SPLIT_ASCII(text) == pieces._SPLIT(text) == pieces.pretokens(text) for text in texts)


def test_equals_library(spark, description):
    rng = random.Random(6)
    texts = [*samples.ODD_TEXTS, "<|endoftext|> it's  a\n  b ", *(samples.prose(rng, 150) for _ in range(30))]
    numbers = rng.sample(range(2**40), len(texts) - 2) + [None, 2**60 + 1]
    library = Tokenizer.from_str(description)
    library.encode_special_tokens = True
    docs = samples.documents(spark, texts, ids=numbers, extra="order").repartition(5)
    rows = read_token_files(write_token_files(docs, description, end_id=2, block_ids=500)).collect()
    start = 0
    expected = sorted(zip(numbers, texts), key=lambda d: (d[0] is not None, d[0]))
    for row, (doc_id, text) in zip(sorted(rows, key=lambda r: r.start), expected, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), description, end_id=2)).count() == 0
