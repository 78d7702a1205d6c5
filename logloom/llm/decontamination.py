"""Finding benchmark passages in a corpus by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document contains a window only if it
contains every word of it, so it is enough to join documents on one word of each window: the one
that is rarest in the corpus (for full containment the necessary prefix of the words, ordered by
rarity, has length one). Where that word occurs, the window can only start at one place; places
that would reach over either end of the document are dropped, and the rest are compared word by word.

The distinct windows are the fixed side of the join. They are broadcast in blocks of about
``block_rows`` rows, and each block is matched with the whole corpus, so a benchmark of any size
fits, whatever its items have in common. Which items a window belongs to is looked up for the windows
that were found. Documents are never shuffled: only the places that match are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.text import words
from logloom.session import materialize

#: Window rows (about 300 bytes each) that one broadcast may hold.
BLOCK_ROWS = 200_000


def item_windows(items: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """(item_id, window): each distinct window of each item.

    An item with fewer than ``width`` words, but not none, is one window.
    """
    cut = items.select(F.col(item_id).cast("string").alias("item_id"), words(F.col(text)).alias("all"))
    cut = cut.where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - width + 1, F.lit(1)))
    windows = cut.select("item_id", "all", F.explode(starts).alias("start"))
    return windows.select("item_id", F.slice("all", F.col("start"), F.lit(width)).alias("window")).distinct()


def _in_blocks(rows: DataFrame, key: str, block_rows: int) -> list[DataFrame]:
    """``rows`` split by ``key`` into parts of about ``block_rows`` rows, each marked for broadcast."""
    blocks = rows.count() // block_rows + 1
    place = F.pmod(F.xxhash64(key), F.lit(blocks))
    return [F.broadcast(rows.where(place == i) if blocks > 1 else rows) for i in range(blocks)]


def _tokens(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, print, all, place, token): one row per word of each document."""
    cut = documents.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("print"), words(F.col(text)).alias("all"))
    return cut.select("doc", "print", "all", F.posexplode("all").alias("place", "token"))


def rarest_words(documents: DataFrame, windows: DataFrame, text: str, block_rows: int) -> DataFrame:
    """(number, window, offset, word): of each of the ``windows`` (number, window), its word with the
    fewest occurrences in all documents."""
    parts = windows.select("number", "window", F.posexplode("window").alias("offset", "word"))
    vocabulary = materialize(parts.select(F.xxhash64("word").alias("key")).distinct(), "window-words")
    tokens = documents.select(F.explode(words(F.col(text))).alias("token"))
    counts = reduce(DataFrame.unionByName, [
        tokens.join(part, F.xxhash64("token") == F.col("key")).groupBy("key").agg(F.count(F.lit(1)).alias("seen"))
        for part in _in_blocks(vocabulary, "key", block_rows)
    ])
    ranked = parts.join(counts, F.xxhash64("word") == F.col("key"), "left")
    rarest = F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word", "offset")).alias("rarest")
    return ranked.groupBy("number", "window").agg(rarest).select("number", "window", "rarest.word", "rarest.offset")


def contamination(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per document: its id, ``print`` (hash of its text), ``n_words``, ``n_hit`` (words inside
    any occurrence of a window) and ``item_ids`` (items with such a window, sorted as text).

    Null and wordless texts have no words and no hits; an item without words has no window. Repeated
    documents each get their row. Columns other than the four named are not read.
    """
    own = materialize(item_windows(items, item_id, item_text, width), "item-windows")
    windows = materialize(own.select("window").distinct().withColumn("number", F.monotonically_increasing_id()), "windows")
    prefixes = materialize(rarest_words(documents, windows, text, block_rows), "window-prefixes")
    prefixes = prefixes.select("number", "window", "offset", F.xxhash64("word").alias("key"))
    tokens, start, size = _tokens(documents, doc_id, text), F.col("place") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + size <= F.size("all"))
    hits = reduce(DataFrame.unionByName, [
        tokens.join(part, (F.xxhash64("token") == F.col("key")) & fits)
        .where(F.slice("all", F.greatest(start, F.lit(0)) + 1, size) == F.col("window"))
        .select("doc", "print", "number", F.struct(start.alias("start"), (start + size).alias("end")).alias("span"))
        for part in _in_blocks(prefixes, "number", block_rows)
    ])
    hits = materialize(hits, "window-places")
    owners = own.join(windows, "window").select("number", "item_id")
    owned = hits.select("doc", "print", "number").distinct().join(owners, "number").select("doc", "print", "item_id")
    found = hits.select("doc", "print", "span").unionByName(owned, allowMissingColumns=True).groupBy("doc", "print").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("found_ids")
    ).select(F.col("doc").alias("hit_doc"), F.col("print").alias("hit_print"), _covered("spans").alias("hit"), "found_ids")
    sizes = documents.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("print"), F.size(words(F.col(text))).cast("long").alias("n_words"))
    same = F.col("doc").eqNullSafe(F.col("hit_doc")) & (F.col("print") == F.col("hit_print"))
    return sizes.join(found, same, "left").select(
        F.col("doc").alias(doc_id),
        "print",
        "n_words",
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("found_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def _covered(spans: str) -> Column:
    """Words covered by sorted (start, end) spans, overlaps counted once."""
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans,
        zero,
        lambda a, s: F.struct(
            (a["covered"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("covered"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
        lambda a: a["covered"],
    )


def is_contaminated(share: int = 20) -> Column:
    """True when at least one word in ``share`` lies inside benchmark windows."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and any other columns) without the contaminated ones."""
    bad = contamination(documents, items).where(is_contaminated())
    bad = bad.select(F.col("doc_id").alias("bad_doc"), F.col("print").alias("bad_print")).distinct()
    same = documents["doc_id"].eqNullSafe(bad["bad_doc"]) & (F.xxhash64(documents["text"]) == bad["bad_print"])
    return documents.join(bad, same, "left_anti")
