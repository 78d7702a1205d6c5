"""Token ids of a corpus in compact binary files.

A file is a row of blocks, each complete in itself:

    4 numbers (unsigned 64-bit): documents, ids, distinct ids, bytes of data
    document ids (signed 64-bit), 1 byte each for "has an id", ids per document (unsigned 64-bit)
    the block's distinct ids, most frequent first (unsigned 32-bit)
    control bytes: two bits for each id, the number of bytes of its rank less one
    data: the rank of each id, lowest byte first, without leading zero bytes

Numbers are little-endian. Frequent ids have low ranks and take one byte. Blocks end between
documents, so memory is bounded by the block size and the longest document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.files import new_file, open_file
from logloom.llm.pieces import PieceEncoder, ids_to_bytes, pretokens
from logloom.llm.workers import let_import, send
from logloom.session import materialize, run_dir

#: Ids in a block, but for the document that ends it.
BLOCK_IDS = 1 << 20
#: For each control byte, which of the four bytes of each of its four ranks are stored.
STORED = (np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[..., None]).reshape(256, 16)


class TokenizerPieces:
    """The ids that a byte-level tokenizer of the tokenizers library gives a text."""

    def __init__(self, description: str):
        self.description, self.texts = description, None

    def __getstate__(self):
        return {"description": self.description, "texts": None}

    def prepared(self) -> PieceEncoder:
        if self.texts is None:
            tokenize = Tokenizer.from_str(self.description).model.tokenize
            letters = _byte_letters()

            def piece_ids(piece: str) -> bytes:
                if piece.isascii() and piece.isprintable():  # of these bytes only the space is written otherwise
                    parts = [part.replace(" ", letters[32]) for part in pretokens(piece)]
                else:
                    parts = [part.encode().decode("latin-1").translate(letters) for part in pretokens(piece)]
                return ids_to_bytes([token.id for part in parts for token in tokenize(part)])

            self.texts = PieceEncoder(piece_ids)
        return self.texts


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unseen = [byte for byte in range(256) if byte not in seen]
    return {byte: chr(byte) for byte in seen} | {byte: chr(256 + i) for i, byte in enumerate(unseen)}


def pack_block(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One block of the documents' ids."""
    flat = np.frombuffer(b"".join(ids), "<u4")
    if flat.max(initial=0) < 1 << 22:  # ids of a usual vocabulary are their own places
        places, counts = flat, np.bincount(flat)
        known = np.arange(len(counts))
    else:
        known, places, counts = np.unique(flat, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(known), "<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    ranks = np.zeros(-(-len(flat) // 4) * 4, "<u4")
    ranks[: len(flat)] = rank[places]
    extra = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = (extra << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 16)[STORED[control]]
    head = np.array([len(ids), len(flat), len(order), len(data)], "<u8")
    parts = [
        head,
        np.array([0 if i is None else i for i in doc_ids], "<i8"),
        np.array([i is not None for i in doc_ids], np.uint8),
        np.array([len(i) // 4 for i in ids], "<u8"),
        known[order].astype("<u4"),
        control,
        data,
    ]
    return b"".join(part.tobytes() for part in parts)


def read_blocks(stream) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """The (document ids, ids of each) of every block in a file."""
    while head := stream.read(32):
        documents, total, distinct, size = np.frombuffer(head, "<u8").tolist()
        take = lambda n, kind: np.frombuffer(stream.read(n * np.dtype(kind).itemsize), kind)
        doc_ids, has_id, lengths = take(documents, "<i8"), take(documents, "u1"), take(documents, "<u8")
        known, control, data = take(distinct, "<u4"), take(-(-total // 4), "u1"), take(size, "u1")
        ranks = np.zeros((len(control), 16), np.uint8)
        ranks[STORED[control]] = data
        ids = known[ranks.reshape(-1).view("<u4")[:total]].tobytes() if total else b""
        ends = (np.cumsum(lengths) * 4).astype(int).tolist()
        yield [i if has else None for i, has in zip(doc_ids.tolist(), has_id)], [ids[a:b] for a, b in zip([0, *ends], ends)]


def library_tokenizer(folder: str | None = None) -> str:
    """The description of the byte-level 50k tokenizer in ``folder`` (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Write all ids in ascending ``doc_id`` order and return the files: (part, path, documents, ids).

    ``tokenizer`` describes a byte-level BPE; strings of its special tokens are ordinary text. Every
    document ends with ``end_id``; null counts as empty. Rows without an id come first. Documents are
    dealt out by ranges of their ids, one file for each range.
    """
    spark = documents.sparkSession
    coder, folder = send(spark, TokenizerPieces(tokenizer)), run_dir(spark, "token-files")
    end = np.uint32(end_id).tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, n_documents, n_ids, held = coder.value.prepared(), 0, 0, 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        with new_file(folder, ".ids") as (path, stream):
            for batch in batches:
                for doc, own in zip(batch["doc"], batch["text"]):
                    doc_ids.append(None if pd.isna(doc) else int(doc))
                    ids.append(texts.ids(own) + end)
                    held += len(ids[-1]) // 4
                    if held >= block_ids:
                        stream.write(pack_block(doc_ids, ids))
                        n_documents, n_ids, held, doc_ids, ids = n_documents + len(ids), n_ids + held, 0, [], []
            if ids:
                stream.write(pack_block(doc_ids, ids))
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path], "documents": [n_documents + len(ids)], "ids": [n_ids + held]})

    # An id that no double could hold exactly must not pass through pandas as one.
    rows = documents.select(F.col(doc_id).cast("string").alias("doc"), F.col(text).alias("text"), F.col(doc_id).alias("order"))
    ordered = rows.repartitionByRange("order").sortWithinPartitions("order").drop("order")
    files = ordered.mapInPandas(write, "part int, path string, documents long, ids long")
    return materialize(files, "token-file-list").where("documents > 0")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in ``files``; ``start`` counts the ids of all before it."""
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    let_import(files.sparkSession)
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with open_file(path) as stream:
                    for doc_ids, ids in read_blocks(stream):
                        starts = start + np.cumsum([0, *(len(i) // 4 for i in ids)])
                        yield pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "start": starts[:-1], "ids": ids})
                        start = starts[-1]

    return placed.repartition(max(files.count(), 1)).mapInPandas(read, "doc_id long, start long, ids binary")
