"""Text quality by pairwise ranking.

A Bradley-Terry model learns one strength per document from preference pairs: a text
labelled good is preferred to one labelled bad, and the logistic loss on the difference of
their features fits the weights. Features describe the whole text: its marks, capitals and
repetitions, and its wording as hashed words and letter triples. A quantile of the strengths
of all labelled texts, the share of bad ones among them, then separates the two.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signupflow.llm.common import WORD_BYTES, staged

#: Score at and above which a document counts as good.
CUT = 0.3
MARKS = b"!?|#$%&*_=+<>{}[]~^@/\\"


#: Buckets of hashed words and of hashed letter triples.
WORDS, TRIPLES = 512, 256
#: Words a text needs for its wording to count half.
HALF_TRUST = 30
#: Added to the penalty on wording weights, divided by the texts of the smaller class: few texts teach little wording.
WORDING_PRIOR = 10
#: Bytes of a text whose triples are counted at a time.
STRIP = 1 << 20


def wording(plain: bytes) -> np.ndarray:
    """Square roots of the shares of hashed words and letter triples in a text without marks and capitals."""
    counts = Counter(plain.split())
    buckets = np.fromiter(map(crc32, counts), np.int64, len(counts)) % WORDS
    words = np.bincount(buckets, np.fromiter(counts.values(), np.float64, len(counts)), WORDS)
    triples = np.zeros(TRIPLES)
    for at in range(0, len(plain) - 2, STRIP):
        codes = np.frombuffer(plain[at : at + STRIP + 2], np.uint8).astype(np.uint32)
        mixed = (codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * np.uint32(2654435761)
        triples += np.bincount(mixed >> 24, minlength=TRIPLES)
    return np.sqrt(np.concatenate([words / max(words.sum(), 1), triples / max(triples.sum(), 1)]))


def features(text: bytes | None) -> np.ndarray:
    """Shares of character classes and of repeated words, also on a log scale that shows small shares, and the wording."""
    text = text or b""
    words = text.split()
    size, n = max(len(text), 1), max(len(words), 1)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(int(seen[65:91].sum() + seen[97:123].sum()), 1)
    counts = Counter(words)
    shares = np.array([
        *(seen[list(MARKS)] / size),
        seen[list(MARKS)].sum() / size,
        seen[65:91].sum() / letters,
        seen[48:58].sum() / size,
        seen[list(b".,;:")].sum() / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        max(counts.values(), default=0) / n,
        1 - len(counts) / n,
    ])
    return np.concatenate([shares, np.log1p(200 * shares), [not words, len(words) / (len(words) + HALF_TRUST)], wording(text.translate(WORD_BYTES))]).astype(np.float32)


def scaled(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features as deviations from the mean; a text of few words says little by its wording."""
    deviations = (rows - mean) / scale
    deviations[:, -WORDS - TRIPLES :] *= rows[:, -WORDS - TRIPLES - 1, None]
    return deviations


def feature_rows(texts: pa.Array) -> np.ndarray:
    """Features of a batch of texts, one row each."""
    return np.array([features(t.as_py()) for t in texts.cast(pa.binary())])


@dataclass
class Ranking:
    """Fitted weights and the feature scales."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Strength of every text of a batch."""
        if not len(texts):
            return np.zeros(0)
        return (scaled(feature_rows(texts), self.mean, self.scale) @ self.weights).astype(np.float64)


def fit_ranking(good: np.ndarray, bad: np.ndarray, opponents: int = 2, ridge: float = 3e-2) -> Ranking:
    """Fit the model to rows of features; every text meets `opponents` texts of the other class, in turn."""
    both = np.concatenate([good, bad])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    a, b = scaled(good, mean, scale), scaled(bad, mean, scale)
    meetings = np.arange(max(len(a), len(b)) * opponents)
    turn = meetings // max(len(a), len(b)) * 7
    ahead = a[(meetings + turn) % len(a)] - b[(meetings + turn * 3) % len(b)]
    weights = np.zeros(both.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-WORDS - TRIPLES :] += WORDING_PRIOR / min(len(good), len(bad))
    for _ in range(30):
        wrong = 1 / (1 + np.exp(np.clip(ahead @ weights, -50, 50)))
        slope = ahead.T @ wrong / len(ahead) - penalty * weights
        curve = np.diag(penalty)
        for at in range(0, len(ahead), 2000):
            part, w = ahead[at : at + 2000], wrong[at : at + 2000]
            curve += part.T @ (part * (w * (1 - w))[:, None].astype(np.float32)) / len(ahead)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return Ranking(mean, scale, weights.astype(np.float32))


def held_out(doc_id) -> F.Column:
    """True for the fifth of all ids that is kept for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """doc_id and quality (0 or 1) of the labels outside the held-out ids."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    return known.select("doc_id", "quality")


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Ranking | None:
    """Fit to at most `per_class` labelled texts of each class, taken in hash order; None if a class has no text."""
    known, order = training_labels(labels), F.xxhash64("doc_id")
    taken = known.where("quality = 1").orderBy(order).limit(per_class).union(known.where("quality = 0").orderBy(order).limit(per_class))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(feature_rows(batch.column(0))), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int32()), rows], names=["quality", "features"])

    sample = docs.join(F.broadcast(taken), "doc_id").select("text", "quality").mapInArrow(scan, "quality int, features array<float>").toArrow()
    quality = sample["quality"].to_numpy()
    if len(set(quality)) < 2:
        return None
    rows = sample["features"].combine_chunks().flatten().to_numpy().reshape(len(quality), -1)
    return fit_ranking(rows[quality == 1], rows[quality == 0])


def text_strengths(docs: DataFrame, model: Ranking) -> DataFrame:
    """doc_id and strength of every document, written once for the threshold and the scores."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.strengths(batch.column(1)))], names=["doc_id", "strength"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return staged(docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, strength double"), "text_strengths")


def separating_strength(strengths: DataFrame, labels: DataFrame) -> float:
    """The strength below which lies the same share of all labelled texts as is labelled bad.

    It is put halfway to the next higher strength, so that a clear gap is cut in its middle.
    """
    known = strengths.join(training_labels(labels), "doc_id")
    share = known.agg(F.avg(1 - F.col("quality"))).first()[0]
    below = known.agg(F.percentile_approx("strength", share, 100_000)).first()[0]
    above = known.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return below if above is None else (below + above) / 2


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3) of every row of `docs`.

    The separating strength gets the score 0.3. NULL and empty texts get the score of a text
    without words. If the labels do not hold both classes there is nothing to learn: every
    score is 0.5. Repeated rows score alike.
    """
    model = learn_quality(docs, labels, per_class)
    if model:
        strengths = text_strengths(docs, model)
        ahead = F.col("strength") - separating_strength(strengths, labels) + math.log(CUT / (1 - CUT))
        scored = strengths.select("doc_id", (1 / (1 + F.exp(-ahead))).alias("score"))
    else:
        scored = docs.select("doc_id", F.lit(0.5).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """The rows of `docs` that the model predicts to be good, in all their columns; see `score_quality`.

    Texts are scored a second time rather than shuffled to their scores.
    """
    model = learn_quality(docs, labels, per_class)
    if not model:
        return docs
    least = separating_strength(text_strengths(docs, model), labels)
    at = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.strengths(batch.column(at)) >= least))

    return docs.mapInArrow(scan, docs.schema)
