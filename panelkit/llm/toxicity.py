"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary documents.

Both models predict a word from the one before. What they have rarely seen falls back to the pair's count in
both classes together, then to how many different words the word follows in their own class, and at last to
its frequency in the whole corpus. Pair counts and frequencies are shared, so rare expressions favour none. A
document is scored by the difference of its log-likelihoods for each word, as the mean over its length and at
its most toxic expression, so a single slur in a long text still counts. A logistic curve, fitted on labelled
documents that the models were not trained on, turns both into a score from 0 to 1.

Expressions in fewer than ``LEAST_COUNT`` training documents are left to the shared backoff, and the models' size is
bounded by the number of training rows. Labels enter through these rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import stored
from panelkit.llm.words import ALNUM, Words, annotate, mix, pieces
from panelkit.sources.tables import read_table

#: Labelled documents of each class that the models are trained on, at most, and those for the curve.
MAX_DOCUMENTS = 20_000
#: Rarer words and pairs count as the shared backoff says.
LEAST_COUNT = 6
#: The curve without labelled documents: only an expression 8 times likelier in toxic text tips the score.
PRIOR_CURVE = np.array([-5.0, 0.3, 2.5])
#: Documents with at least this score are called toxic.
TOXIC_SCORE = 0.7


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of every word with the one before it, from the second word on."""
    return mix(words[1:] + words[:-1] * np.uint64(0xD6E8FEB86659FD93))


class Lookup:
    """Values by 64-bit hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys.astype(np.int64).view(np.uint64))
        self.keys, self.values = keys.astype(np.int64).view(np.uint64)[order], values[order].astype(np.float64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the hashes that have a value, and of their values."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        if not len(self.keys):
            return at[:0], at[:0]
        found = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[found] == hashes[at]
        return at[same], found[same]

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        out = np.full(len(hashes), default)
        at, found = self.places(hashes)
        out[at] = self.values[found]
        return out


def _discounts(times: dict[int, int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = [max(1, times.get(k, 0)) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(float(k), max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]


def _kept(n: Column, discounts: list[float]) -> Column:
    """What is left of a count; one below ``LEAST_COUNT`` is left to backoff altogether."""
    return F.when(n >= LEAST_COUNT, n - F.when(n == 1, discounts[0]).when(n == 2, discounts[1]).otherwise(discounts[2])).otherwise(0.0)


def _times(rows: DataFrame) -> dict[int, int]:
    return {r["n"]: r["count"] for r in rows.where("n <= 4").groupBy("n").count().collect()}


class PairModel:
    """Probabilities of a word after another from (pair, before, word, n), and what they leave to backoff."""

    def __init__(self, pairs: DataFrame):
        pairs = pairs.withColumn("kept", _kept(F.col("n"), _discounts(_times(pairs))))
        contexts = pairs.groupBy("before").agg(F.sum("n").alias("all"), F.sum("kept").alias("kept")).where("all > 1")
        often = pairs.where(F.col("n") >= LEAST_COUNT).join(contexts.select("before", "all"), "before").select("pair", (F.col("kept") / F.col("all")).alias("p")).toPandas()
        contexts = contexts.toPandas()
        self.pairs = Lookup(often["pair"].to_numpy(), often["p"].to_numpy())
        self.rest = Lookup(contexts["before"].to_numpy(), 1 - contexts["kept"].to_numpy() / contexts["all"].to_numpy())

    def probability(self, words: np.ndarray, pairs: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        return np.r_[0.0, self.pairs.get(pairs, 0.0)] + np.r_[1.0, self.rest.get(words[:-1], 1.0)] * backoff


class WordModel:
    """Probabilities of words in one class by how many different words they follow."""

    def __init__(self, pairs: DataFrame):
        follows = pairs.groupBy("word").agg(F.count("*").alias("n"))
        total = max(1, follows.agg(F.sum("n")).first()[0] or 0)
        words = follows.where(F.col("n") >= LEAST_COUNT).select("word", _kept(F.col("n"), _discounts(_times(follows))).alias("kept")).toPandas()
        self.words = Lookup(words["word"].to_numpy(), words["kept"].to_numpy() / total)
        self.unseen = 1 - float(self.words.values.sum())

    def probability(self, words: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        return self.words.get(words, 0.0) + self.unseen * backoff


def corpus_frequencies(documents: DataFrame, words: np.ndarray) -> Lookup:
    """How frequent each of ``words`` is in all documents; all words are counted, so the work follows the texts alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in pieces(batches):
            hashes, times = np.unique(Words(data, offsets, ALNUM, lower=True).hashes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, hashes.view(np.int64)]), pa.array(np.r_[times.sum(), times])], ["word", "n"])

    wanted = documents.sparkSession.createDataFrame(pd.DataFrame({"word": np.r_[-1, words]}))  # bounded like the training rows
    sums = stored(documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "toxicity-words")
    sums = sums.join(F.broadcast(wanted), "word", "left_semi").toPandas().set_index("word")["n"]
    every = max(1, int(sums.get(-1, 0)))
    return Lookup(words, sums.reindex(words).fillna(0.5).to_numpy() / every)


def _evidence(models, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean log-likelihood ratio, toxic to ordinary, of each document and of its most toxic expression."""
    toxic, ordinary, both, shared = models
    text = Words(data, offsets, ALNUM, lower=True)
    ratio = np.zeros(len(text) + 1)
    if len(text):
        words = text.hashes()
        pairs, frequency = _pair_hashes(words), shared.get(words, float(shared.values.min(initial=1e-9)))
        likely = [own.probability(words, pairs, both.probability(words, pairs, alone.probability(words, frequency))) for own, alone in (toxic, ordinary)]
        ratio[:-1] = np.log(likely[0] / likely[1])
    sums = np.concatenate([[0.0], np.cumsum(ratio)])
    counts = text.counts()
    mean = (sums[text.bounds[1:]] - sums[text.bounds[:-1]]) / np.maximum(counts, 1)
    worst = np.zeros(len(counts))
    if len(text):
        worst[counts > 0] = np.maximum.reduceat(ratio, text.bounds[:-1][counts > 0])
    return mean, worst


def _features(mean: np.ndarray, worst: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(mean)), 10 * mean, worst])


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards ``PRIOR_CURVE``; classes weigh the same."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)

    def loss(beta: np.ndarray) -> float:
        return float((weight * np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ beta))).sum() + ((beta - PRIOR_CURVE) ** 2).sum() / 2)

    beta = PRIOR_CURVE.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (weight * (p - y)) + (beta - PRIOR_CURVE)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(beta)), grad)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta - step
    return beta


def train(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS):
    """The two class models, the corpus' word frequencies and the curve.

    ``labels`` has (doc_id, toxic); of each class at most ``max_documents`` are used, and as many ordinary
    as toxic ones, so that neither model knows more words. A quarter of them fits the curve.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {int(t): n for t, n in marked.groupBy("toxic").count().collect()}
    least = min(max_documents, sizes.get(1, 0), sizes.get(0, 0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, least / max(1, sizes.get(1, 0))).otherwise(least / max(1, sizes.get(0, 0)))
    chosen = marked.where(draw < share).withColumn("curve", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about 2 * max_documents rows
    sample = stored(sample, "toxicity-sample")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            text = Words(data, offsets, ALNUM, lower=True)
            words, owner = text.hashes(), text.owners()
            same = owner[1:] == owner[:-1]
            toxic = rows.column(1).to_numpy(zero_copy_only=False)[owner[1:][same]]
            pair, word = _pair_hashes(words).view(np.int64), words.view(np.int64)
            found = pd.DataFrame({"text": owner[1:][same], "pair": pair[same], "before": word[:-1][same],
                                  "word": word[1:][same], "toxic": toxic.astype(np.int64)})
            yield pa.RecordBatch.from_pandas(found.drop_duplicates().drop(columns="text"), preserve_index=False)

    # a pair counts once for each document that holds it, so repeating it there adds nothing
    counted = stored(sample.where("not curve").select("text", "toxic").mapInArrow(pairs, "pair long, before long, word long, toxic long")
                     .groupBy("pair", "before", "word", "toxic").agg(F.count("*").alias("n")), "toxicity-pairs")
    toxic, ordinary = ((PairModel(own), WordModel(own)) for own in (counted.where("toxic = 1"), counted.where("toxic = 0")))
    both = PairModel(counted.groupBy("pair", "before", "word").agg(F.sum("n").alias("n")))
    shared = corpus_frequencies(documents, np.union1d(toxic[1].words.keys, ordinary[1].words.keys).view(np.int64))
    models = documents.sparkSession.sparkContext.broadcast((toxic, ordinary, both, shared))
    known = measure(sample.where("curve"), models, ["toxic"]).select("document.toxic", "mean", "worst").toPandas()
    return models, _fit_curve(_features(known["mean"].to_numpy(), known["worst"].to_numpy()), known["toxic"].to_numpy(float))


def measure(documents: DataFrame, models, keep: list[str]) -> DataFrame:
    """(document, mean, worst): the log-likelihood ratios for each word, over all and of the most toxic expression."""
    def work(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array(x) for x in _evidence(models.value, data, offsets)]

    return annotate(documents, keep, work, "mean double, worst double")


def toxicity(documents: DataFrame, models, curve: np.ndarray, keep: list[str]) -> DataFrame:
    """(document, score) from 0 to 1. Null and empty texts get the score of no evidence; repeated rows agree."""
    b = [float(x) for x in curve]
    odds = F.lit(b[0]) + b[1] * 10 * F.col("mean") + b[2] * F.col("worst")
    return measure(documents, models, keep).select("document", (1 / (1 + F.exp(-odds))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: the CRC-32 of its id, as text, leaves 1 divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    models, curve = train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity(documents, models, curve, ["doc_id"]).select("document.doc_id", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
