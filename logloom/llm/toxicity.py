"""Toxicity scores from compression: which of two dictionaries shortens a text's words more?

One zstandard dictionary holds the words that mark toxic texts, the other the commonest words of
ordinary texts. Every word is a window that is compressed with both; the difference of the two
lengths tells which side it resembles, also for forms that were never seen. A text is judged by its
most toxic windows, and the evidence that makes it toxic is calibrated on labelled texts.

Training reads at most ``max_toxic`` and ``max_ordinary`` labelled texts, chosen by a hash of their
ids; scoring reads every word of every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.text import lower_ascii
from logloom.llm.workers import send

_WORD = re.compile(r"[^\W\d_]+")
#: Length of the letter sequences by which marking words are found, and how many are enough to explain a text.
_GRAM, _ENOUGH = 5, 4
#: Windows of a text that are summed into its evidence; bytes of a compressed window that say nothing.
_TOP, _FRAME = 2, 8
#: Ordinary words in the dictionary of ordinary texts.
_COMMON = 30_000
_PLACES = np.arange(512, dtype="<u4") << 21


def _grams(word: str) -> set[str]:
    """Its short letter sequences, and its longer beginnings."""
    word = f" {word} "
    return {word[i : i + _GRAM] for i in range(max(len(word) - _GRAM + 1, 1))} | {word[:i] for i in range(_GRAM + 1, min(len(word), 11) + 1)}


def _without_copies(texts: list[set[str]]) -> list[set[str]]:
    """Texts that share at most 60% of their words with an earlier one; copies would make chance words look telling."""
    kept: list[set[str]] = []
    for words in texts:
        if len(words) < 20 or all(len(words & other) <= 0.6 * min(len(words), len(other)) for other in kept if len(other) >= 20):
            kept.append(words)
    return kept


def marking_words(toxic: list[set[str]], ordinary: list[set[str]]) -> list[str]:
    """Words of toxic texts that hold letter sequences rare in ordinary ones, most telling sequence last.

    The most telling sequence is taken first, and texts that are explained well enough by then no
    longer count; so what toxic texts merely have by chance is not taken.
    """
    toxic = _without_copies(toxic)
    usual = Counter(gram for words in ordinary for gram in {g for w in words for g in _grams(w)})
    where: dict[str, dict[int, list[str]]] = defaultdict(lambda: defaultdict(list))
    for i, words in enumerate(toxic):
        for word in sorted(words):
            for gram in _grams(word):
                where[gram][i].append(word)
    needed, found = [_ENOUGH] * len(toxic), []
    least = math.log(len(where) + 1)
    telling = {}
    for gram, texts in where.items():
        share = (usual[gram] + 0.5) / (len(ordinary) + 1)
        if len(texts) > 2 and len(texts) > 4 * share * len(toxic):
            telling[gram] = math.log(len(toxic) * share)
    while telling:
        open_texts = {g: [i for i in where[g] if needed[i] > 0] for g in telling}
        weight = {g: len(t) * (math.log(len(t)) - telling[g]) for g, t in open_texts.items() if len(t) > 2}
        telling = {g: telling[g] for g, w in weight.items() if w > least}
        if not telling:
            break
        best = max(telling, key=lambda g: (weight[g], g))
        words = Counter(word for texts in where[best].values() for word in texts)
        found.append([word for word, _ in sorted(words.items(), key=lambda w: (-w[1], w[0]))[:40]])
        for i in open_texts[best]:
            needed[i] -= 1
        taken = {g for word in words for g in _grams(word) if g in telling and set(where[g]) <= set(where[best])} | {best}
        for gram in taken:
            telling.pop(gram, None)
    return list(dict.fromkeys(word for words in reversed(found) for word in reversed(words)))


class CompressionJudge:
    """Two dictionaries and the calibrated evidence at which a text is toxic with probability 0.7."""

    def __init__(self, toxic: list[set[str]], ordinary: list[set[str]]):
        common = Counter(word for words in ordinary for word in sorted(words)).most_common(_COMMON)
        self.contents = [_wide(word for word, _ in reversed(common)), _wide(marking_words(toxic, ordinary))]
        self.level, self.known = math.inf, None
        if toxic and ordinary and all(self.contents):
            usual, bad = (np.array([self.evidence(words) for words in side]) for side in (ordinary, toxic))
            levels = np.unique(np.concatenate([usual, bad]))
            levels = (levels + np.append(levels[1:], levels[-1] + 1)) / 2
            # A clean text that is rejected weighs as much as two toxic ones that are not.
            errors = [2 * (usual >= level).mean() + (bad < level).mean() for level in levels]
            self.level = float(levels[int(np.argmin(errors))])

    def evidence(self, words) -> float:
        """How much shorter, in percent, the most toxic windows get with the toxic dictionary; summed."""
        if self.known is None or len(self.known) > 800_000:
            self.known, self.compress = {}, [_compressor(content) for content in self.contents]
        known, top = self.known, [0.0] * _TOP
        for word in words:
            if (gain := known.get(word)) is None:
                window = _wide([word])
                usual, toxic = (len(compress(window)) for compress in self.compress)
                gain = known[word] = 100 * (usual - toxic) / (usual - _FRAME)
            if gain > top[0]:
                top = sorted([gain, *top[1:]])
        return sum(top)

    def score(self, text: str | None) -> float:
        """Between 0 and 1; 0.7 is the calibrated level. Without examples of both kinds every text gets 0."""
        if self.level == math.inf:
            return 0.0
        amount = self.evidence(set(_WORD.findall(text or ""))) - self.level
        return 1 / (1 + 3 / 7 * math.exp(-amount / 10))

    def __getstate__(self):
        return self.__dict__ | {"known": None, "compress": None}


def _wide(words) -> bytes:
    """Words with four bytes a letter, the highest bits telling its place in the word.

    So zstandard finds beginnings and whole words again, and not the same syllables elsewhere.
    """
    parts = [np.frombuffer(f" {word} ".encode("utf-32-le"), "<u4") for word in words]
    places = lambda n: _PLACES[:n] if n <= len(_PLACES) else np.resize(_PLACES, n)
    return b"".join([(part + places(len(part))).tobytes() for part in parts])


def _compressor(content: bytes):
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=19)
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False).compress


def train(documents: DataFrame, labels: DataFrame, max_toxic: int = 600, max_ordinary: int = 2400) -> CompressionJudge:
    """Learn from ``labels`` (doc_id, toxic) and their documents (doc_id, text).

    Only distinct words leave the cluster, of at most ``max_toxic + max_ordinary`` texts.
    """
    sides = []
    for toxic, most in ((1, max_toxic), (0, max_ordinary)):
        some = labels.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        texts = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")
        words = F.array_join(F.array_distinct(F.split(lower_ascii(F.coalesce("text", F.lit(""))), r"\s+")), " ")
        sides.append([set(_WORD.findall(row[0])) for row in texts.orderBy("doc_id").select(words).limit(most).collect()])
    return CompressionJudge(*sides)


def with_toxicity(documents: DataFrame, judge: CompressionJudge, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with the column ``score``; null and empty texts are judged as texts without words.

    An existing column of that name is replaced.
    """
    shared = send(documents.sparkSession, judge)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(text) for text in batch], dtype=float)

    return documents.withColumn(score, scored(lower_ascii(F.col(text))))
