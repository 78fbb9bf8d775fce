"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear model over word and word-stem features is trained by non-negative
positive-unlabelled learning. Unlabelled text is a mixture with a known share
of toxic documents, so the risk on clean text is the risk on unlabelled text
minus that share's part of the risk on toxic text. Where this estimate falls
below zero the model overfits, and the step goes the other way.

Training reads a bounded sample; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textbytes import as_bytes, prefix_hashes, runs, span_hashes

#: Features are hashed into so many slots.
SLOTS = 1 << 18
#: Lengths in bytes of the stems that are features beside whole words.
STEMS = (4, 5, 6)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


@dataclass(frozen=True)
class Model:
    """Weights by feature slot and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; empty and null texts get the intercept's."""
        z = self.intercept + float(self.weights[text_features(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def text_features(text: str | None) -> np.ndarray:
    """Distinct slots of a text's words and word stems, without case."""
    data = _LOWER[as_bytes(text)]
    starts, ends = runs(_LETTER[data])
    if not len(starts):
        return np.zeros(0, np.int32)
    prefix = prefix_hashes(data)
    found = [span_hashes(prefix, starts, ends) ^ np.uint64(1)]
    for size in STEMS:
        long = starts[ends - starts >= size]
        found.append(span_hashes(prefix, long, long + size))
    return np.unique(np.concatenate(found) % np.uint64(SLOTS)).astype(np.int32)


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, n_features: int = 2048,
        steps: int = 600, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Train on feature slots of toxic and of unlabelled texts.

    ``prior`` is the share of toxic texts among the unlabelled. The features
    used are those whose frequency differs most, in standard errors, between
    the two. Without toxic or unlabelled examples the model returns the prior.
    """
    prior = float(np.clip(prior, 1e-3, 0.999))
    start = float(np.log(prior / (1 - prior)))
    weights = np.zeros(SLOTS, np.float32)
    if not positive or not unlabelled:
        return Model(weights, start)
    count = lambda texts: np.bincount(np.concatenate(texts), minlength=SLOTS)
    p, u = count(positive) / len(positive), count(unlabelled) / len(unlabelled)
    error = np.sqrt((p * (1 - p) + 1e-3) / len(positive) + (u * (1 - u) + 1e-3) / len(unlabelled))
    chosen = np.argsort(-np.abs(p - u) / error, kind="stable")[:n_features]
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(chosen)), np.float32)
        for row, slots in enumerate(texts):
            columns = place[slots]
            out[row, columns[columns >= 0]] = 1
        return out

    xp, xu = matrix(positive), matrix(unlabelled)
    w, b = np.zeros(len(chosen), np.float32), np.float32(start)
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        zp, zu = xp @ w + b, xu @ w + b
        clean_risk = _softplus(zu).mean() - prior * _softplus(zp).mean()
        gp_clean, gu = prior * _sigmoid(zp) / len(zp), _sigmoid(zu) / len(zu)
        if clean_risk >= 0:
            gp = -prior * _sigmoid(-zp) / len(zp) - gp_clean
        else:
            gp, gu = gp_clean, -gu
        slope = xp.T @ gp.astype(np.float32) + xu.T @ gu.astype(np.float32) + decay * w
        gradient = np.append(slope, gp.sum() + gu.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), np.float32(b - move[-1])
    weights[chosen] = w
    return Model(weights, float(b))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [text_features(x.as_py()).tobytes() for x in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["confirmed"], pa.array(slots, pa.binary())], ["confirmed", "slots"])


def train(documents: DataFrame, labels: DataFrame, max_positive: int = 1500, max_unlabelled: int = 5000) -> Model:
    """Fit a model to labelled documents.

    ``labels`` has doc_id and toxic; rows with a null in either are ignored.
    The sample is bounded by ``max_positive`` confirmed toxic documents and
    ``max_unlabelled`` others, chosen by a hash of doc_id whatever their label.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    prior = known.agg(F.avg("toxic")).first()[0]
    pick = lambda ids, most, confirmed: ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        most).withColumn("confirmed", F.lit(confirmed))
    sample = pick(known.where("toxic = 1"), max_positive, True).union(pick(documents, max_unlabelled, False))
    # The limits above bound the broadcast.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "confirmed").mapInArrow(
        _features, "confirmed boolean, slots binary").collect()
    slots = lambda confirmed: [np.frombuffer(r.slots, np.int32) for r in rows if r.confirmed is confirmed]
    return fit(slots(True), slots(False), 0.0 if prior is None else prior)


def score(documents: DataFrame, model: Model, keep: bool = False) -> DataFrame:
    """Return (doc_id, score) for every row, from its whole text alone.

    ``keep`` returns all columns of ``documents`` with the score, which replaces
    a column of that name.
    """
    rows = documents.drop("score") if keep else documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = rows.columns if keep else ["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(x.as_py()) for x in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), scores], [*names, "score"])

    schema = T.StructType([*(rows.schema[name] for name in names), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def held_out() -> Column:
    """Whether a document's label is kept back to measure the model: a quarter
    of all documents, by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; learn from the labels that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = train(documents.where(~held_out()), labels.where(~held_out()))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
