"""A quality classifier trained without labels.

Simple heuristics vote on each document of a sample: low quality, good, or no
opinion. They overlap and err, so expectation-maximisation estimates how often
each one's votes are right, and from that the probability that a document is of
low quality. Those probabilities train a logistic regression on hashed
word shapes, which then scores every document.

Only the fit uses a sample, of SAMPLE_ROWS documents drawn from the whole
table. Every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table
from .text_arrays import blocks, mix, utf8, word_hashes, words

SAMPLE_ROWS = 5000
FEATURES = 1024

#: Each heuristic calls a document low quality if its measure exceeds the upper
#: bound, good if it is below the lower one, and abstains between. Most know one
#: defect, whose absence says nothing, so they never call a document good.
#: Measures are shares of the document's words, or of its letters for capitals.
HEURISTICS = {"symbols": (-1, 0.3), "capitals": (-1, 0.5), "exclamations": (-1, 0.3), "repeats": (-1, 0.2), "separators": (-1, 0.2),
              "digits": (-1, 0.5), "signs": (-1, 0.5), "irregular": (0.1, 0.3)}

_SYMBOL, _SIGN, _UPPER, _LETTER, _DIGIT = (np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in (
    b"#*$%&<>", b"!\"#$%&()*+/:;<=>?@[]^_`{|}~", bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)]), b"0123456789"))


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.r_[0, np.cumsum(values, dtype=np.float64)]
    return sums[offsets[1:]] - sums[offsets[:-1]]


def word_shapes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature of each word, each row's first word, and whether a word repeats
    the one before it. The feature hashes that and the first and last byte."""
    hashes, first = word_hashes(data, offsets)
    starts, ends, _ = words(data, offsets)
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = hashes[1:] == hashes[:-1]
    repeats[first[:-1][first[:-1] < len(hashes)]] = False
    shape = repeats.astype(np.int64) << 16 | data[starts].astype(np.int64) << 8 | data[ends - 1]
    return (mix(shape) % np.uint64(FEATURES)).astype(np.int64), first, repeats


def votes(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """A column for each heuristic: 1 low quality, 0 good, -1 no opinion."""
    count = np.maximum(np.diff(first), 1)
    of = lambda table: _per_row(table[data], offsets)
    repeated = _per_row(repeats, first)
    measures = [of(_SYMBOL) / count, of(_UPPER) / np.maximum(of(_LETTER), 1), of(np.arange(256) == ord("!")) / count,
                repeated / count, of(np.arange(256) == ord("|")) / count, of(_DIGIT) / count, of(_SIGN) / count,
                (repeated + of(_SIGN)) / count]
    bounds = np.array([*HEURISTICS.values()]).T[:, None]
    table = np.array(measures).T
    return np.where(table > bounds[1], 1, np.where(table < bounds[0], 0, -1)).astype(np.int8)


def low_quality_probability(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation over the heuristics' votes. A heuristic's
    accuracy is the share of its votes that agree with what all of them, weighted
    by their accuracies, say of the documents."""
    low, good = votes == 1, votes == 0
    chance = (low.sum(axis=1) + 0.1) / (low.sum(axis=1) + good.sum(axis=1) + 1)
    for _ in range(rounds):
        agreeing = (chance[:, None] * low + (1 - chance[:, None]) * good).sum(axis=0)
        accuracy = np.clip((agreeing + 4) / ((low | good).sum(axis=0) + 5), 0.01, 0.99)
        prior = np.clip(chance.mean(), 0.01, 0.99)
        log_odds = np.log(prior / (1 - prior)) + (low.astype(int) - good) @ np.log(accuracy / (1 - accuracy))
        chance = 1 / (1 + np.exp(-log_odds))
    return chance


@dataclass
class Scorer:
    """Logistic regression on the mean of a document's word weights."""

    bias: float
    weights: np.ndarray

    def good_probability(self, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        mean = _per_row(self.weights[shapes], first) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(np.clip(self.bias + mean, -30, 30)))


def fit_scorer(features: np.ndarray, low: np.ndarray, penalty: float = 0.01, rounds: int = 12) -> Scorer:
    """Newton's method for ridge logistic regression with soft labels."""
    x = np.c_[np.ones(len(features)), features]
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - low) + ridge * weights
        curve = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(curve, slope)
    return Scorer(float(weights[0]), weights[1:])


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for a, b in blocks(offsets):
            part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            shapes, first, repeats = word_shapes(part, at)
            row = np.repeat(np.arange(b - a), np.diff(first))
            counts = np.bincount(row * FEATURES + shapes, minlength=(b - a) * FEATURES).reshape(-1, FEATURES)
            features = (counts / np.maximum(np.diff(first), 1)[:, None]).astype("<f4")
            yield pa.record_batch([pa.array([v.tobytes() for v in votes(part, at, first, repeats)], pa.binary()),
                                   pa.array([f.tobytes() for f in features], pa.binary())], names=["votes", "features"])


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Scorer:
    """Fit the scorer on at most ``sample_rows`` documents drawn at random."""
    total = docs.count()
    share = min(1.0, 1.1 * sample_rows / max(total, 1))
    rows = docs.select("text").sample(share, seed=7).limit(sample_rows).mapInArrow(_sample_rows, "votes binary, features binary").collect()
    given = np.frombuffer(b"".join(r.votes for r in rows), np.int8).reshape(-1, len(HEURISTICS))
    features = np.frombuffer(b"".join(r.features for r in rows), "<f4").reshape(-1, FEATURES)
    return fit_scorer(features.astype(np.float64), low_quality_probability(given) if len(rows) else np.zeros(0))


def with_quality(docs: DataFrame, scorer: Scorer, threshold: float = 0.5) -> DataFrame:
    """``docs`` in a struct ``row``, with quality (the probability that the
    document is good) and kept (whether it reaches ``threshold``).

    A text without words, or null, gets the score of an average document.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(pc.struct_field(batch["row"], "text"))
            scores = [np.zeros(0)]
            for a, b in blocks(offsets):
                shapes, first, _ = word_shapes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                scores.append(scorer.good_probability(shapes, first))
            quality = np.concatenate(scores)
            yield pa.record_batch([batch["row"], pa.array(quality), pa.array(quality >= threshold)], names=["row", "quality", "kept"])

    packed = docs.select(F.struct(*docs.columns).alias("row"))
    schema = packed.select("row").schema.add("quality", "double").add("kept", "boolean")
    return packed.mapInArrow(apply, schema)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier, trained on them, calls good."""
    return with_quality(docs, train(docs)).where("kept").select("row.*")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, quality, kept) for every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return with_quality(docs, train(docs)).select("row.doc_id", "quality", "kept")
