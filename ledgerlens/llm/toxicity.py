"""Toxicity scores from two Kneser-Ney language models, one per class.

A text's score compares its log-likelihoods per word under a model of toxic and
one of ordinary texts. Both take a fixed discount off each word's count and hand
it to one shared distribution: how many different words come before a word, over
both classes. A rare word is thus about as likely in either. Likelihoods that
differ by less than a factor reflect topic and language and count as equal. A
logistic curve turns the difference into a score from 0 to 1. Both the factor and
the curve are fitted on labelled texts that the models did not count.

Counts lie in tables of fixed size addressed by hashes, so a model has the same
size whatever it was fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlens.llm.key_filter import likely_in
from ledgerlens.llm.shingles import PUNCTUATION, column_words, in_runs
from ledgerlens.session import ship_package

# One labelled document in CURVE_SHARE sets the curve, up to CURVE_DOCS per class:
# those with the lowest hashes of their ids. The words of all others are counted.
CURVE_DOCS = 1_600
CURVE_SHARE = 5

WORD_SLOTS = 1 << 21
DISCOUNT = 0.75

# Logs of the factors tried, by which a word must be likelier in one class to count.
LEAST_GAINS = (0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0)


@dataclass
class ToxicityModel:
    gains: np.ndarray     # per word slot: toxic less ordinary log-likelihood
    least: float          # what a gain must exceed to count
    curve: np.ndarray     # weights of the logistic curve


def text_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of the words of a run of texts, without punctuation, with each text's bounds."""
    for part in in_runs(column):
        words, bounds = column_words(part, PUNCTUATION)
        yield (words % np.uint64(WORD_SLOTS)).astype(np.int64), bounds


def word_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """From ``text`` and ``toxic``: each word's count by class, and how many different words precede it.

    The start of a text counts as a word before its first one. Pairs of words are
    counted in short runs of texts, so a common pair is few rows, then over all tasks
    and then by word. The driver gets one row per word.
    """
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            at = 0
            for words, bounds in text_words(batch.column("text")):
                label = np.repeat(toxic[at:at + len(bounds) - 1], np.diff(bounds))
                at += len(bounds) - 1
                before = np.concatenate([[WORD_SLOTS], words[:-1]])[:len(words)]
                before[bounds[:-1][bounds[:-1] < len(words)]] = WORD_SLOTS
                # The label is the lowest bit, so a pair's two classes lie side by side.
                found, count = np.unique((before * WORD_SLOTS + words) * 2 + label, return_counts=True)
                is_toxic = found % 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found // 2), pa.array(count * (1 - is_toxic)), pa.array(count * is_toxic)],
                    names=["pair", "ordinary", "toxic"])

    pairs = (texts.select("text", "toxic").mapInArrow(run, "pair long, ordinary long, toxic long")
             .groupBy("pair").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    rows = pairs.groupBy((F.col("pair") % WORD_SLOTS).alias("word")).agg(
        F.sum("ordinary"), F.sum("toxic"), F.count(F.lit(1))).toArrow()
    slot, ordinary, toxic, different = (rows.column(i).to_numpy() for i in range(4))
    counts, preceding = np.zeros((WORD_SLOTS, 2)), np.zeros(WORD_SLOTS)
    counts[slot], preceding[slot] = np.stack([ordinary, toxic], 1), different
    return counts, preceding


def class_gains(counts: np.ndarray, preceding: np.ndarray) -> np.ndarray:
    """How much likelier each word is in toxic texts than in ordinary ones, as a logarithm."""
    shared = (preceding + 0.5) / (preceding + 0.5).sum()
    total = np.maximum(counts.sum(axis=0), 1)
    # The smaller class sets the discount, so that both are smoothed alike.
    kept = np.maximum(counts - DISCOUNT * total / total.min(), 0) / total
    likely = kept + (1 - kept.sum(axis=0)) * shared[:, None]
    return np.log(likely[:, 1] / likely[:, 0]).astype(np.float32)


def beyond(gains: np.ndarray, least: float) -> np.ndarray:
    """What of each gain exceeds the least one that counts."""
    return np.sign(gains) * np.maximum(np.abs(gains) - np.float32(least), 0)


def differences(gains: np.ndarray, least: float, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: toxic less ordinary log-likelihood per word, and the number of words."""
    found, sizes = [np.zeros(0)], [np.zeros(0, np.int64)]
    for words, bounds in text_words(column):
        sums = np.concatenate([[0.0], np.cumsum(beyond(gains[words], least), dtype=np.float64)])
        sizes.append(np.diff(bounds))
        found.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(sizes[-1], 1))
    return np.concatenate(found), np.concatenate(sizes)


def _features(difference: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The difference, and how far it exceeds what chance gives a text of this length."""
    return np.stack([difference, difference * np.sqrt(words), np.ones(len(words))], 1)


def fit_curve(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small ridge, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (p - y)) + 0.01 * w
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def curve_loss(x: np.ndarray, y: np.ndarray, weights: np.ndarray, folds: int = 5) -> float:
    """Weighted log loss on texts that the curve was not fitted on, one fold after another."""
    fold, loss = np.arange(len(y)) % folds, 0.0
    for i in range(folds):
        w = fit_curve(x[fold != i], y[fold != i], weights[fold != i])
        side = np.where(y[fold == i] == 1, -1, 1) * (x[fold == i] @ w)
        loss += float(weights[fold == i] @ np.logaddexp(0, side))
    return loss


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", curve_docs: int = CURVE_DOCS) -> ToxicityModel:
    """Count the words of all labelled documents but at most ``curve_docs`` of each class, which set factor and curve.

    Rows without a label, an id or a text do not count. With one class only, or
    none, every score is the share of toxic labels (0 without any).
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = known.filter(F.pmod(F.xxhash64(F.lit(1), key), F.lit(CURVE_SHARE)) == 0)
    ordinary, toxic = (share.filter(F.col("toxic") == value).orderBy(F.xxhash64(key)).limit(curve_docs) for value in (0, 1))
    # At most 2 * curve_docs ids: small whatever the corpus.
    curve = F.broadcast(ordinary.union(toxic))
    texts = docs.select(F.col(key), F.col(text).alias("text")).filter("text is not null")
    # Labels grow with the corpus, so they are never sent to every task whole.
    counted = known.join(curve, key, "left_anti").hint("merge")
    gains = class_gains(*word_counts(likely_in(texts, known, [key]).join(counted, key)))
    held = curve_differences(texts.join(curve, key), gains).toPandas().sort_values(["hash", "words"])
    y = held["toxic"].to_numpy(float)
    if len(set(y)) < 2:
        share = shares.get(1, 0) / max(1, sum(shares.values()))
        return ToxicityModel(gains, 0.0, np.array([0, 0, np.log(max(share, 1e-9) / max(1 - share, 1e-9))]))
    # Weigh each class by its share of all labels, not of the fitted ones.
    weights = np.where(y == 1, shares[1] / y.sum(), shares[0] / (1 - y).sum())
    weights *= len(y) / weights.sum()
    x = [_features(d, held["words"].to_numpy()) for d in np.stack(held["differences"]).T]
    best = int(np.argmin([curve_loss(features, y, weights) for features in x]))
    return ToxicityModel(gains, LEAST_GAINS[best], fit_curve(x[best], y, weights))


def curve_differences(texts: DataFrame, gains: np.ndarray) -> DataFrame:
    """``toxic``, number of ``words`` and, for each of LEAST_GAINS, the difference of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [differences(shared.value, least, batch.column(2)) for least in LEAST_GAINS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found[0][1]), pa.array(list(np.stack([d for d, _ in found], 1)),
                                                                                  pa.list_(pa.float64()))],
                names=["toxic", "hash", "words", "differences"])

    return texts.select(F.col("toxic").cast("long").alias("toxic"), F.xxhash64("text").alias("hash"), "text").mapInArrow(
        run, "toxic long, hash long, words long, differences array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text",
                   name: str = "score") -> DataFrame:
    """The columns ``keep`` and each text's score; null and empty texts have the score of no evidence."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*[docs.schema[c] for c in keep], StructField(name, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            x = _features(*differences(model.gains, model.least, batch.column(len(keep))))
            score = 1 / (1 + np.exp(-np.clip(x @ model.curve, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(score)], names=schema.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def held_out(key: str) -> Column:
    """One document in five, by the checksum of its id, is kept from fitting."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with models of the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out("doc_id"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
