"""Scoring texts with a recurrent language model learned from the corpus.

``learn`` counts every word of the training texts, then trains the gated model of ``gru.py`` on all of
them, in rounds: learners work through texts of their own, their weights are averaged, and the next round,
with twice as many learners, goes on from there. So a larger corpus gives a better model, in time that
grows with the logarithm of its size if the cluster grows along. The model predicts frequent words directly. Of other words it predicts the last letter, and the word's share of all
words with that ending comes from the counts, so every word of every text has a probability.

Scoring never needs the whole vocabulary in one place. The commonest words travel with the model (their
number is fixed); all others are looked up by a join, where none of them can be a hot key.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.gru import GatedModel
from logloom.llm.workers import let_import, send
from logloom.session import materialize, run_dir

#: The end of a text, counted as a word; no word is a space.
END = " "
#: The most words that travel with the model, those it predicts directly, and the endings told apart.
COMMON, FREQUENT, ENDINGS = 100_000, 1500, 30

#: About so many texts, drawn at random, start the model off: one learner reads them ``PASSES`` times.
FIRST, PASSES = 1000, 4
#: Tokens that a learner holds at a time, and learners whose weights one task adds up.
BATCH, TOGETHER = 2_000_000, 64


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased, and the end."""
    return [*(text or "").encode().lower().split(), END.encode()]


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts, summed in each task before anything is moved."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update(tokens(value))
                if len(seen) > 300_000:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    table = lambda seen: pd.DataFrame({"word": pd.Series([w.decode() for w in seen], dtype=object), "n": list(seen.values())})
    let_import(documents.sparkSession)
    counted = documents.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return materialize(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


@dataclass
class LanguageModel:
    """The trained model, the common words, and the counts (a stored table) of all words."""

    network: GatedModel
    place: dict[bytes, int]
    kind: np.ndarray  # of each common word, its token for the network
    counts: np.ndarray
    endings: dict[str, int]
    ending_size: np.ndarray  # occurrences + distinct words + 1 of each kind of other words
    total: int
    distinct: int
    trained: int = 0  # tokens that the network has learned from

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Tokens for the network, places of the common words, and the other words."""
        words = tokens(text)
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int32, len(words))
        kinds, other = self.kind[places], np.flatnonzero(places < 0)
        rare = b" ".join([words[i] for i in other.tolist()]).decode().split(" ") if len(other) else []
        kinds[other] = [self.endings.get(word[-1], self.endings[""]) for word in rare]
        return kinds, places[places >= 0], rare

    def score(self, texts) -> pd.DataFrame:
        """Of each text all that the common words tell, and its other words."""
        encoded = [self.encode(text) for text in texts]
        likelihood = self.network.log_likelihood([kinds for kinds, _, _ in encoded], lanes=512) / np.log(10)
        words, logs, sizes = self.network.words, np.log10(self.counts + 1), np.log10(self.ending_size)
        rows = []
        for (kinds, places, rare), model in zip(encoded, likelihood):
            by_ending = places[self.kind[places] >= words]
            model += logs[by_ending].sum() - sizes[kinds[kinds >= words] - words].sum()
            rows.append((len(kinds), int((self.counts[places] > 0).sum()), logs[places].sum(), model, rare))
        return pd.DataFrame(rows, columns=["n_tokens", "n_common", "common_log", "model", "rare"])


def _vocabulary(counts: DataFrame) -> LanguageModel:
    """A model that knows the words' counts and is not trained yet."""
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = 0
    if sums[1] > COMMON:
        least = counts.agg(F.percentile_approx("n", 1 - COMMON / sums[1], 1_000_000)).first()[0]
    common = counts.where((F.col("n") > least) | (F.col("word") == END)).toPandas()
    common = common.assign(later=common["word"] != END).sort_values(["later", "n", "word"], ascending=[True, False, True], ignore_index=True)
    if not len(common) or common["word"][0] != END:
        common = pd.concat([pd.DataFrame({"word": [END], "n": [0]}), common], ignore_index=True)
    words, n = common["word"].to_list(), common["n"].to_numpy(np.int64)
    frequent = min(FREQUENT, len(words))
    ending = F.substring("word", -1, 1)
    by_ending = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    top = [(r.ending, r.n, r.words) for r in by_ending.where(F.col("ending") != END).orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()]
    endings = {e: frequent + i for i, (e, _, _) in enumerate(top)} | {"": frequent + len(top)}
    size = np.array([n + v for _, n, v in top] + [sums[0] + sums[1] - sum(n + v for _, n, v in top)], float)
    for word, own in zip(words[:frequent], n.tolist()):
        size[endings.get(word[-1], endings[""]) - frequent] -= own + (own > 0)  # these are predicted directly
    mass = np.cumsum(np.sqrt(n[:frequent] + 1.0))
    classes = np.unique((mass / mass[-1] * 16).astype(int), return_inverse=True)[1]
    class_of = np.concatenate([classes, classes[-1] + 1 + np.arange(len(size))])
    kind = np.array([*range(frequent), *(endings.get(w[-1], endings[""]) for w in words[frequent:])], np.int32)
    network = GatedModel(class_of, frequent, np.concatenate([n[:frequent], size]))
    return LanguageModel(network, {w.encode(): i for i, w in enumerate(words)}, kind, n, endings, size + 1, sums[0], sums[1])


def learn(documents: DataFrame, text: str = "text", per_learner: int = 4000) -> tuple[LanguageModel, DataFrame]:
    """The model and the counts (word, n) of all training ``documents``.

    The network is trained on every text; about ``per_learner`` of them go to each learner after the first. Without
    any text every word is equally unknown.
    """
    counts = word_counts(documents, text)
    model = _vocabulary(counts)
    texts = int(model.counts[0])  # each has one end
    if texts:
        rounds = _dealt(documents.select(F.col(text).alias("text")), model, texts, per_learner)
        sizes = {row["round"]: row["count"] for row in rounds.groupBy("round").count().collect()}
        first = min(sizes)

        def one(number: int) -> int:
            own, learners = rounds.where(F.col("round") == number).select("kinds"), max(1, round(sizes[number] / per_learner))
            return _train(own, model.network, learners, lanes=32 if number == first else 128)

        for _ in range(PASSES - 1):
            one(first)
        model.trained = sum(one(number) for number in sorted(sizes))
    return model, counts


def _dealt(texts: DataFrame, model: LanguageModel, n: int, per_learner: int) -> DataFrame:
    """(kinds, round): every text as tokens for the network (16-bit integers), filed by a round drawn at random.

    Round 0 gets about ``FIRST`` texts, round 1 ``per_learner``, and every other one twice as many as the one before.
    """
    shared = send(texts.sparkSession, model)

    @F.pandas_udf("binary")
    def kinds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.encode(value)[0].astype(np.int16).tobytes() for value in batch], dtype=object)

    place = F.rand(7) * n - FIRST
    number = F.when(place < 0, 0).otherwise(F.floor(F.log2(place / per_learner + 1)) + 1).cast("int")
    path = run_dir(texts.sparkSession, "training-tokens")
    texts.select(kinds("text").alias("kinds"), number.alias("round")).write.partitionBy("round").parquet(path)
    return texts.sparkSession.read.schema("kinds binary, round int").parquet(path)


def _train(texts: DataFrame, network: GatedModel, learners: int, lanes: int) -> int:
    """Let each learner go on from ``network`` with its share of ``texts``, and give it their average; returns the tokens read."""
    shared = send(texts.sparkSession, network)

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, held, seen, learner = [], 0, 0, copy.deepcopy(shared.value)
        for value in (value for batch in batches for value in batch["kinds"]):
            own.append(np.frombuffer(value, np.int16))
            held += len(own[-1])
            if held >= BATCH:
                learner.train(own, lanes)
                own, held, seen = [], 0, seen + held
        learner.train(own, lanes)
        if seen + held:
            yield pd.DataFrame({"learned": [learner.flat().tobytes()], "seen": [seen + held]})

    def averaged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = 0.0, 0
        for batch in batches:
            for values, own in zip(batch["learned"], batch["seen"]):
                total, seen = total + np.frombuffer(values, np.float32) * float(own), seen + own
        if seen:
            yield pd.DataFrame({"learned": [(total / seen).astype(np.float32).tobytes()], "seen": [seen]})

    rows = texts.repartition(learners).mapInPandas(learned, "learned binary, seen long")
    while learners > 1:
        learners = -(-learners // TOGETHER)
        rows = rows.repartition(learners).mapInPandas(averaged, "learned binary, seen long")
    result = rows.first()
    network.set_flat(np.frombuffer(result.learned, np.float32))
    return result.seen


def score(documents: DataFrame, model: LanguageModel, counts: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    ``score`` is the model's log10 probability of the text with its end, ``base_score`` that of counts alone
    (each word one more than counted, and one more word than known). Null counts as empty.
    """
    shared = send(documents.sparkSession, model)

    @F.pandas_udf("n_tokens long, n_common long, common_log double, model double, rare array<string>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield shared.value.score(batch)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc"), scored(F.col(text)).alias("own"))
    rows = materialize(rows.select("row", "doc", "own.*"), "scored-texts")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word")  # words never seen add nothing
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count(F.lit(1)).alias("n_rare"))
    rare_log, unit = F.coalesce("rare_log", F.lit(0.0)), float(np.log10(model.total + model.distinct + 1))
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("doc").alias(doc_id),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("common_log") + rare_log - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("model") + rare_log).alias("score"),
    )
