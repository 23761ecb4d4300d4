"""A learned quality score: a linear support-vector model on naive Bayes features.

A text is described by which short byte sequences it has, and by how much it repeats
its words. Each such indicator counts with the logarithm of how much more often good
texts have it than bad ones. A linear model with hinge loss is then fitted by dual
coordinate descent, and its margins are turned into probabilities on texts held back
from the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bytewords import utf8_texts

#: Labelled texts that the model learns from.
TRAINING_TEXTS = 6000
_PAIRS, _TRIPLES, _REPEATS = 1 << 16, 1 << 17, 16
_FEATURES = _PAIRS + _TRIPLES + _REPEATS
_HELD_BACK, _EPOCHS, _COST = 5, 12, 1.0


def indicators(text: bytes) -> np.ndarray:
    """The numbers of the features that a text has: pairs and triples of bytes, and how
    many of its words are new ones, in sixteenths."""
    present = np.zeros(_FEATURES, bool)
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    pairs = codes[:-1] << 8 | codes[1:]
    present[pairs] = True
    triples = (pairs[:-1] << 8 | codes[2:]) * np.uint32(2654435761)
    present[_PAIRS + (triples >> np.uint32(15))] = True
    words = text.split()
    if words:
        present[_PAIRS + _TRIPLES + (len(set(words)) * (_REPEATS - 1)) // len(words)] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class QualityModel:
    """``score`` is the probability that a text would be labelled good."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features))) + self.bias)

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def _log_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much more often good texts have each feature, smoothed, as a logarithm."""
    counts = np.ones((2, _FEATURES))
    for features, is_good in zip(texts, good, strict=True):
        counts[int(is_good), features] += 1
    shares = counts / (np.bincount(good.astype(int), minlength=2) + 2)[:, None]
    return np.log(shares[1] / shares[0])


def fit_classifier(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the model to texts given by their features."""
    if good.all() or not good.any():  # one class only, or no texts at all
        return QualityModel(np.zeros(_FEATURES), 4.0 if len(good) and good.all() else -4.0 if len(good) else 0.0)
    held = np.arange(len(texts)) % _HELD_BACK == 0
    if len(np.unique(good[held])) < 2 or len(np.unique(good[~held])) < 2:
        held = np.zeros(len(texts), bool)
    learned = np.flatnonzero(~held)
    ratios = _log_ratios([texts[i] for i in learned], good[learned])
    sign = np.where(good, 1.0, -1.0)
    # Both classes weigh the same, whatever their sizes.
    most = _COST * np.where(good, 1 / good[learned].mean(), 1 / (1 - good[learned].mean())) / 2
    values = {i: ratios[texts[i]] / np.sqrt(max(1, len(texts[i]))) for i in learned}
    squares = {i: values[i] @ values[i] + 1.0 for i in learned}
    dual, weights, bias = np.zeros(len(texts)), np.zeros(_FEATURES), 0.0
    order = np.random.default_rng(42)
    for _ in range(_EPOCHS):
        for i in order.permutation(learned):
            gradient = sign[i] * (weights[texts[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[texts[i]] += step * values[i]
                bias += step
                dual[i] = new
    model = QualityModel(weights * ratios, bias)
    checked = np.flatnonzero(held) if held.any() else learned
    margins = np.array([model.margin(texts[i]) for i in checked])
    model.slope, model.offset = _calibrated(margins, good[checked])
    return model


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton's method
    with labels moved slightly inwards so that a clean split doesn't give a step."""
    goal = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (chance - goal) + 1e-3 * curve
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve = curve - step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return float(max(curve[0], 1e-3)), float(curve[1])


def learn_quality(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the whole texts they
    belong to: at most ``training_texts`` labels, chosen by a hash of their ids."""
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select(F.col("doc_id").alias("_id"), "quality")
              .orderBy(F.xxhash64("_id"), "_id").limit(training_texts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [indicators(text).tobytes() for text in utf8_texts(batch.column("text"))]
            yield pa.record_batch({"place": batch.column("place"), "quality": batch.column("quality"),
                                   "features": pa.array(features, pa.binary())})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select(F.xxhash64("doc_id").alias("place"), F.col("quality").cast("int").alias("quality"), "text")
            .mapInArrow(describe, "place long, quality int, features binary").collect())
    rows.sort(key=lambda row: (row["place"], row["features"]))
    return fit_classifier([np.frombuffer(row["features"], np.int32) for row in rows],
                          np.array([row["quality"] == 1 for row in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every
    row of ``docs``. A NULL or empty text has no indicators and gets the score that
    follows from the model's bias. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(indicators(text)) for text in utf8_texts(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
