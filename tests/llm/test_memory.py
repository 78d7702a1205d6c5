"""Memory of the encoders and the language model on awkward corpora."""

from __future__ import annotations

import tracemalloc

import numpy as np

from logloom.llm.byte_bpe import BytePairCoder
from logloom.llm.gru import GatedModel
from logloom.llm.pieces import PieceEncoder


def test_one_very_long_text_among_short_ones():
    model = GatedModel(np.array([0, 0, 1]), 2, np.ones(3))
    texts = [np.zeros(1_000_000, np.int32)] + [np.ones(5, np.int32)] * 255
    tracemalloc.start()
    steps = sum(int((owner >= 0).sum()) for _, owner, _ in model._windows(texts, 256))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert steps == 1_000_000 + 5 * 255
    assert peak < 60e6


def test_texts_without_spaces_take_bounded_memory():
    encoder = PieceEncoder(lambda piece: piece.encode("utf-32-le"), keep=4_000_000)
    tracemalloc.start()
    for i in range(20_000):
        assert encoder.ids("".join(chr(0x4E00 + (i * j) % 9000) for j in range(200)) + "\n字").startswith(b"\0N")
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 5e6


def test_a_finished_task_leaves_no_remembered_pieces():
    coder = BytePairCoder({bytes([byte]): byte for byte in range(256)})
    tracemalloc.start()
    assert len(coder.prepared().texts.ids(" ".join(map(str, range(50_000))))) == 4 * 288_889
    full = tracemalloc.get_traced_memory()[0]
    coder.forget()
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert full > 5e6 and held < 1e6
    assert coder.prepared().texts.ids("a b") == b"a\0\0\0 \0\0\0b\0\0\0"
