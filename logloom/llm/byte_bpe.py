"""Byte-level BPE encoding and decoding of whole texts.

Encoding looks up every pre-token in two tiers. A minimal perfect hash over the vocabulary resolves
pre-tokens that are vocabulary entries in one probe. The rest are merged: their bytes form a
linked list, and a heap of adjacent pairs yields the lowest-ranked merge, leftmost first, until
no pair is in the vocabulary. Each executor works through its own partitions; the vocabulary is
the only thing that is broadcast.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.pieces import Memory, PieceEncoder, ids_to_bytes, pretokens
from logloom.llm.workers import send


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def multilingual_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual 50k vocabulary in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


class PerfectHash:
    """A minimal perfect hash: each of n known keys has its own slot below n.

    Keys are dealt into buckets. Buckets with several keys, largest first, look for a displacement
    that puts all their keys into free slots; single keys then take the slots left over.
    """

    def __init__(self, keys: list[bytes]):
        self.n, self.buckets = len(keys), max(len(keys) // 3, 1)
        self.shift = np.zeros(self.buckets, np.int64)
        self.keys: list[bytes | None] = [None] * self.n
        dealt: dict[int, list[bytes]] = {}
        for key in keys:
            dealt.setdefault(xxhash.xxh64_intdigest(key) % self.buckets, []).append(key)
        crowded = sorted((b for b in dealt.items() if len(b[1]) > 1), key=lambda b: -len(b[1]))
        for bucket, own in crowded:
            shift = 1
            while len({*(slots := [self._slot(k, shift) for k in own])}) < len(own) or any(self.keys[s] is not None for s in slots):
                shift += 1
            self.shift[bucket] = shift
            for slot, key in zip(slots, own):
                self.keys[slot] = key
        free = (i for i, key in enumerate(self.keys) if key is None)
        for bucket, own in dealt.items():
            if len(own) == 1:
                slot = next(free)
                self.shift[bucket], self.keys[slot] = -slot - 1, own[0]
        self.shift = self.shift.tolist()

    def _slot(self, key: bytes, shift: int) -> int:
        return xxhash.xxh64_intdigest(key, shift) % self.n

    def slot(self, key: bytes) -> int:
        """The slot of ``key``, or -1 when it is not one of the known keys."""
        if not self.n:
            return -1
        shift = self.shift[xxhash.xxh64_intdigest(key) % self.buckets]
        slot = -shift - 1 if shift < 0 else self._slot(key, shift)
        return slot if self.keys[slot] == key else -1


class BytePairCoder:
    """Encodes with one vocabulary; every single byte must be an entry."""

    #: Bytes that remembered pieces of text, and the pre-tokens merged for them, may take in a worker.
    PIECES, PRETOKENS = 40_000_000, 80_000_000

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.slot_ids = [np.uint32(ranks[key]).tobytes() for key in self.whole.keys]
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self.texts = None

    def __getstate__(self):
        return self.__dict__ | {"merged": None, "texts": None, "pairs": None}

    def prepared(self) -> BytePairCoder:
        """This coder with its piece memory, which stays with the Python worker and is never sent."""
        if self.texts is None:
            self.merged = Memory(self.pretoken_ids, "", self.PRETOKENS)
            self.texts = PieceEncoder(self.piece_ids, self.PIECES)
            self.wide, known = max(self.ranks.values()) + 1, self.ranks.get
            cuts = ((known(t[:i]), known(t[i:]), rank) for t, rank in self.ranks.items() for i in range(1, len(t)))
            self.pairs = {a * self.wide + b: rank for a, b, rank in cuts if a is not None and b is not None}
        return self

    def forget(self) -> None:
        """Drop what is remembered, for workers are kept when their task is over."""
        self.merged = self.texts = self.pairs = None

    def piece_ids(self, piece: str) -> bytes:
        self.merged.make_room()
        return b"".join(map(self.merged.__getitem__, pretokens(piece)))

    def pretoken_ids(self, pretoken: str) -> bytes:
        token = pretoken.encode()
        slot = self.whole.slot(token)
        return self.slot_ids[slot] if slot >= 0 else ids_to_bytes(self.merge(token))

    def merge(self, token: bytes) -> list[int]:
        """Ids of a pre-token that is no vocabulary entry."""
        merged, wide = self.pairs.get, self.wide
        ids = [self.byte_ids[byte] for byte in token]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [new << 32 | i for i, (a, b) in enumerate(pairwise(ids)) if (new := merged(a * wide + b)) is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            new, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= end or merged(ids[i] * wide + ids[j]) != new:
                continue  # one of the two has been merged since
            k = after[i] = after[j]
            ids[i], ids[j] = new, -wide
            if k < end:
                before[k] = i
                if (joined := merged(new * wide + ids[k])) is not None:
                    heapq.heappush(heap, joined << 32 | i)
            if (h := before[i]) >= 0 and (joined := merged(ids[h] * wide + new)) is not None:
                heapq.heappush(heap, joined << 32 | h)
        return [i for i in ids if i >= 0]


def token_table(ranks: dict[bytes, int]) -> pa.BinaryArray:
    """The bytes of every token, by rank."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def spelled_out(ids: bytes, tokens: pa.BinaryArray) -> bytes:
    """The bytes that ``ids`` stand for."""
    if not ids:
        return b""
    _, ends, data = tokens.take(pa.array(np.frombuffer(ids, "<u4"))).buffers()
    return data[: np.frombuffer(ends, "<i4")[len(ids) // 4]].to_pybytes()


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``documents`` with the column ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    Strings of special tokens are ordinary text. Null and empty texts have no ids. An existing column of that name
    is replaced.
    """
    coder = send(documents.sparkSession, BytePairCoder(ranks))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = coder.value.prepared().texts
        for batch in batches:
            yield pa.array((texts.ids(text.as_py()) for text in batch), pa.binary(), size=len(batch))
        coder.value.forget()

    return documents.withColumn(ids, encode(F.col(text)))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``decoded``: the UTF-8 bytes that its ids stand for; null ids count as none.

    An existing column of that name is replaced.
    """
    tokens = send(encoded.sparkSession, token_table(ranks))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((spelled_out(value.as_py(), tokens.value) for value in batch), pa.binary(), size=len(batch))

    return encoded.withColumn(decoded, decode(F.col(ids)))
