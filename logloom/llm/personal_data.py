"""Finding personal data, and the words that would give it away.

Addresses and numbers are found by their form. Removing them is not enough when the words around them
point to the same value wherever they occur: a name next to its only phone number, say. How much a
word reveals is estimated from the whole corpus. With P the share of a value's mentions among all
words, a word that stands near the value in c of its f occurrences tells log(c / f / P) of the -log P
that there is to know; from ``disclosure`` of it on, the word is removed too where it stands near the
value. All of this is counted over distinct texts, so copies change nothing, and a word that stands near a
value in few different contexts does not reveal it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logloom.llm.text import unused, words
from logloom.llm.workers import let_import
from logloom.session import materialize

KINDS = ["email", "ip", "card", "phone", "term"]
#: Words on either side of a value that count as near.
REACH = 6
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")  # a match can only begin where a number does
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_values(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every address and number, by kind and place; ends are exclusive."""
    found, last = [], 0
    for at in _DOMAIN.finditer(text):
        start = at.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at.start():
            found.append((0, start, last := at.end()))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *m.span()))
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _near(text: str, start: int, end: int, reach: int = REACH) -> list[tuple[int, int]]:
    """Places of the words next to a value. A side is searched in ever wider parts of the text."""
    width = 40 * reach
    while True:
        low, high = max(0, start - width), min(len(text), end + width)
        before, after = ([m.span() for m in _WORD.finditer(text, *part)] for part in ((low, start), (end, high)))
        if (len(before) > reach or not low) and (len(after) > reach or high == len(text)):
            return before[-reach:] + after[:reach]
        width *= 4


def _copy(text: str) -> Column:
    """A hash that equal texts share."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def mentions(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(row, doc_id, copy, values, near): of each text a hash, the values (kind, start, end), and each word near
    one as (entity, at, context, word, start, end), where ``at`` is the value's start."""

    def one(text: str | None):
        values, near = find_values(text or ""), []
        for kind, start, end in values:
            places = _near(text, start, end)
            around = [text[a:b].encode().lower() for a, b in places]
            context = xxh64_intdigest(b" ".join(around)) >> 1
            value = _NOT_DIGIT.sub("", text[start:end]) if kind > 1 else text[start:end].lower()
            near += [(f"{KINDS[kind]}:{value}", start, context, w.decode(), a, b) for w, (a, b) in zip(around, places)]
        return values, near

    kinds = "values array<struct<kind:int,start:int,end:int>>, near array<struct<entity:string,at:int,context:long,word:string,start:int,end:int>>"

    @F.pandas_udf(kinds)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([one(text) for text in batch], columns=["values", "near"])

    let_import(documents.sparkSession)
    row, copy = F.monotonically_increasing_id().alias("row"), _copy(text).alias("copy")
    rows = documents.select(row, F.col(doc_id).alias("doc_id"), copy, found(F.col(text)).alias("found"))
    return materialize(rows.select("row", "doc_id", "copy", "found.*"), "mentions")


def revealing_words(documents: DataFrame, text: str, near: DataFrame, disclosure: float, least_contexts: int) -> DataFrame:
    """(entity, word): words that reveal a value, by their counts in all distinct texts of ``documents``."""
    contexts = near.select("entity", "context", "word").distinct()
    pairs = contexts.groupBy("entity", "word").agg(F.count(F.lit(1)).alias("contexts")).where(F.col("contexts") >= least_contexts)
    pairs = materialize(pairs.select("entity", "word"), "candidate-words")
    if pairs.isEmpty():
        return pairs
    places = near.select("entity", "word", "copy", "start").distinct().join(pairs, ["entity", "word"], "left_semi")
    together = places.groupBy("entity", "word").agg(F.count(F.lit(1)).alias("together"))
    mentioned = near.select("entity", "copy", "at").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("mentioned"))
    texts = documents.groupBy(_copy(text).alias("copy")).agg(F.count(F.lit(1)).alias("copies"), F.max(F.size(words(F.col(text)))).alias("size"))
    texts = materialize(texts, "distinct-texts")
    total = texts.agg(F.sum("size").alias("total"))
    share = F.col("mentioned") / F.col("total")
    known = together.join(mentioned, "entity").crossJoin(F.broadcast(total))  # total is one row
    known = materialize(known.withColumn("most", F.col("together") / F.pow(share, 1 - disclosure)), "word-limits")

    read = documents.select(_copy(text).alias("copy"), F.explode(F.array(words(F.col(text)))).alias("words"))

    # A word that stands more than ``most`` times in some of the texts can't reveal anything. Most candidates are such
    # common words, so a part of the texts is counted first and they are left out; the result is the same.
    part = read.where(F.pmod("copy", F.lit(16)) == 0).join(texts, "copy").select("copies", F.explode("words").alias("word"))
    seen = part.groupBy("word").agg(F.sum(1 / F.col("copies")).alias("seen"))
    common = seen.join(known.groupBy("word").agg(F.max("most").alias("most")), "word").where(F.col("seen") > F.col("most") * 1.000001)
    known = known.join(materialize(common.select("word"), "common-words"), "word", "left_anti")

    everywhere = read.select("copy", F.explode("words").alias("word")).join(known.select("word").distinct(), "word", "left_semi")
    often = everywhere.groupBy("copy", "word").agg(F.count(F.lit(1)).alias("n")).join(texts, "copy")
    known = known.join(often.groupBy("word").agg(F.sum(F.col("n") / F.col("copies")).alias("often")), "word")
    told = F.log(F.least(F.col("together") / F.col("often"), F.lit(1.0)) / share)
    return known.where(told >= disclosure * -F.log(share)).select("entity", "word")


def personal_data(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", disclosure: float = 0.95, least_contexts: int = 3
) -> DataFrame:
    """One row per document: (doc_id, spans), each span (kind, start, end) in code points, by kind and place.

    ``kind`` is a place in ``KINDS``; the last one marks revealing words. Null counts as empty.
    """
    found = mentions(documents, doc_id, text)
    near = found.select("row", "copy", F.explode("near").alias("near")).select("row", "copy", "near.*")
    telling = revealing_words(documents, text, near, disclosure, least_contexts)
    terms = near.join(telling, ["entity", "word"], "left_semi").groupBy("row")
    terms = terms.agg(F.collect_set(F.struct(F.lit(4).alias("kind"), "start", "end")).alias("terms"))
    outside = lambda t: ~F.exists("values", lambda v: (t["start"] < v["end"]) & (v["start"] < t["end"]))
    spans = F.when(F.col("terms").isNull(), F.col("values")).otherwise(F.concat("values", F.filter("terms", outside)))
    return found.join(terms, "row", "left").select("doc_id", F.array_sort(spans).alias("spans"))


def sanitised(text: str, spans) -> str:
    """``text`` with values replaced by their kind, and revealing words removed."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], "" if KINDS[kind] == "term" else f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def sanitised_documents(documents: DataFrame, text: str = "text", disclosure: float = 0.95, least_contexts: int = 3) -> DataFrame:
    """``documents`` with every text ``sanitised``; null stays null.

    The documents are stored once with a number each, since their own ids may repeat or be missing.
    """
    row, spans = unused(documents, "row"), unused(documents, "spans")
    stored = materialize(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = personal_data(stored, row, text, disclosure, least_contexts).select(F.col("doc_id").alias(row), F.col("spans").alias(spans))

    @F.pandas_udf("string")
    def clean(texts: pd.Series, kinds: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, kinds, starts, ends)
        return pd.Series([None if t is None else sanitised(t, list(zip(k, a, b))) for t, k, a, b in rows], dtype=object)

    parts = [F.col(f"{spans}.{part}") for part in ("kind", "start", "end")]
    return stored.join(found, row).withColumn(text, clean(F.col(text), *parts)).select(*documents.columns)
