"""Spelling variants: words one letter apart, each led to its most frequent form.

All words form a trie, and their reversals another. A place in a word stands for a pair of nodes, one for
the letters before it and one for those after it. Two words of equal length are neighbours when they have a
pair in common although one letter is skipped in both; a longer word is a neighbour of a shorter one when
its pair around a skipped letter is the other's pair at a place between letters. One shuffle of all pairs
therefore brings all neighbours together, and as only the skipped letter differs, no more words than the
alphabet has letters meet at a pair, plus one.

Nodes are numbered on the way down: a child's number is a 64-bit hash of its parent's and its letter, so
every task numbers the tries alike without a shared dictionary. Words meet wrongly only if both numbers of a
pair agree by chance, one in 2^128.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.text import lower_ascii
from logloom.llm.workers import let_import
from logloom.operators.ordering import with_position
from logloom.session import materialize

#: What a pair stands for: a place between letters, a skipped letter, and one that the same letter comes before.
BETWEEN, SKIPPED, REPEATED = 0, 1, 2
#: Letters whose pairs are made at a time, and those that a task gets.
CHUNK, SHARE = 1 << 20, 1 << 19
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def letter_runs(text: Column) -> Column:
    """The words of a text in Latin letters, A-Z lower-cased; null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), "[^a-z\\u00C0-\\u00FF]+"), "")


def trie_nodes(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the nodes on every word's way down a trie: ``lengths + 1`` for each word, one word after another.

    Word i has its letters from ``starts[i]``, read forwards (``step`` 1) or backwards (-1), its nodes from ``starts[i] + i``.
    """
    nodes = np.full(len(letters) + len(starts), step, np.int64).view(np.uint64)
    longest = np.argsort(-lengths, kind="stable")
    first, node = starts[longest], (starts + np.arange(len(starts)))[longest]
    if step < 0:
        first, node = first + lengths[longest] - 1, node + lengths[longest]
    sorted_lengths = -lengths[longest]
    for depth in range(int(lengths.max(initial=0))):
        on = np.searchsorted(sorted_lengths, -depth)  # words longer than ``depth``
        at = node[:on] + step * depth
        x = nodes[at] * _FACTORS[0] + letters[first[:on] + step * depth]
        x = (x ^ (x >> np.uint64(32))) * _FACTORS[1]
        nodes[at + step] = x ^ (x >> np.uint64(32))
    return nodes.view(np.int64)


def node_pairs(ids: np.ndarray, words: list[str]) -> pd.DataFrame:
    """(before, after, id, kind) for every place between letters and every letter of the words."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    down, up = trie_nodes(letters, starts, lengths, 1), trie_nodes(letters, starts, lengths, -1)
    owner = np.repeat(ids, lengths + 1)
    letter_at = np.arange(len(letters)) + np.repeat(np.arange(len(words)), lengths)  # the node before each letter
    repeated = np.zeros(len(letters), bool)
    repeated[1:] = letters[1:] == letters[:-1]
    repeated[starts[lengths > 0]] = False
    return pd.DataFrame(
        {
            "before": np.concatenate([down, down[letter_at]]),
            "after": np.concatenate([up, up[letter_at + 1]]),
            "id": np.concatenate([owner, owner[letter_at]]),
            "kind": np.concatenate([np.full(len(down), BETWEEN), np.where(repeated, REPEATED, SKIPPED)]).astype(np.int8),
        }
    )


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) of all ``words`` (id, word), without repeats, that have neighbours: how many, and the smallest id of them."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum(batch["word"].str.len().to_numpy()) // CHUNK
            for _, some in batch.groupby(part):
                yield node_pairs(some["id"].to_numpy(), some["word"].to_list())

    let_import(words.sparkSession)
    # A word grows into about twenty times its size in pairs, so tasks get far fewer words than a scan would give them.
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    placed = words.select("id", "word").repartition(-(-letters // SHARE) or 1).mapInPandas(pairs, "before long, after long, id long, kind byte")
    met = placed.groupBy("before", "after").agg(F.collect_list(F.struct("id", "kind")).alias("met")).where(F.size("met") > 1)

    # Of a letter's repeats only the first counts as inserted, so every two neighbours meet once.
    def near(a: Column, b: Column) -> Column:
        inserted = F.least(a["kind"], b["kind"]) == BETWEEN
        return (a["id"] != b["id"]) & (~inserted | (F.greatest(a["kind"], b["kind"]) == SKIPPED))

    others = F.transform("met", lambda a: F.struct(a["id"].alias("id"), F.transform(F.filter("met", lambda b: near(a, b)), lambda b: b["id"]).alias("near")))
    found = met.select(F.explode(others).alias("one")).select("one.id", F.size("one.near").alias("n"), F.array_min("one.near").alias("best"))
    return found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """(id, root): where following ``forms`` (id, form) leads, at most ``steps`` of them."""
    known = materialize(forms.select("id", F.col("form").alias("root")), "forms")
    while steps > 1:
        onward = known.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        known = known.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root"))
        known, steps = materialize(known, "forms"), -(-steps // 2)
    return known


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """One row per distinct word of ``words`` (word: one row per occurrence): (word, form, root, n, n_near, form_n).

    Words have at least ``least_letters`` letters and ``least_count`` occurrences ``n``. ``form`` is the most
    frequent word one inserted, deleted or replaced letter away, the first in code-point order of several, if it is
    ``factor`` times as frequent; ``root`` is where following the forms ends. Null is no word.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2, or forms could lead in circles")
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.where(F.col("n") >= least_count), "word-counts")
    # Ids follow frequency, so the most frequent neighbour is the one with the smallest id.
    known = materialize(with_position(counts, [F.desc("n"), F.asc("word")], "id"), "words")
    near = neighbours(known)
    other = known.select(F.col("id").alias("best"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    all_near = known.join(near, "id", "left").join(other, "best", "left")
    is_form = F.col("best_n") >= factor * F.col("n")
    judged = materialize(
        all_near.select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best")).alias("form_id"),
            F.when(is_form, F.col("best_word")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
        ),
        "judged-words",
    )
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = last_forms(judged.where("form_id is not null").select("id", F.col("form_id").alias("form")), int(np.ceil(np.log(most) / np.log(factor))))
    named = known.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    out = judged.join(roots, "id", "left").join(named, "root", "left")
    return out.select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
