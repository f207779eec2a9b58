"""Toxicity of whole texts: a linear classifier over character n-grams with naive Bayes scaling.

A feature is the presence of a character n-gram anywhere in the text, scaled by
its naive Bayes log-count ratio: how much more often toxic texts have it than
others. A logistic regression on the scaled features gives the probability. Only
n-grams whose frequencies clearly differ between the classes are kept, so scoring
a text is one pass over its bytes with a small lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.labels import probability, training_sample
from claimwise.llm.words import IS_SPACE, blocks
from claimwise.session import read_table

ORDERS = (4, 5, 6)
HASH_BITS = 20
TRAINING_ROWS = 4000
FEATURES = 1500
STEPS = 300
DECAY = 3e-3

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[IS_SPACE] = 32


def gram_slots(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Hash slot of the character n-gram that starts at each byte; slot 0 where it would leave its text."""
    folded = np.concatenate([_FOLD[data], np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data), "<u8", folded, strides=(1,))  # the eight bytes from each byte on
    keys = (eight << np.uint64(64 - 8 * order)) * np.uint64(0x9E3779B97F4A7C15)
    slots = (keys >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    for i in range(1, order):
        at = offsets[1:] - i
        slots[at[at >= 0]] = 0
    return slots


@dataclass
class ToxicityModel:
    """Weights of the kept n-grams: per order, the feature in each hash slot (0: none)."""

    feature: list[np.ndarray]
    weight: np.ndarray
    bias: float

    def present(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features in each text, each counted once: text and feature numbers."""
        found = []
        for order, feature in zip(ORDERS, self.feature, strict=True):
            own = feature[gram_slots(data, offsets, order)]
            at = np.flatnonzero(own)
            text = np.searchsorted(offsets, at, "right") - 1
            found.append(text * len(self.weight) + own[at])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.weight), pairs % len(self.weight)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, feature = self.present(data, offsets)
        return probability(self.bias + np.bincount(text, self.weight[feature], minlength=len(offsets) - 1))


def train(texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
    """Fit the classifier; without texts of both classes every text gets the share of toxic ones."""
    toxic = labels > 0
    share = (toxic.sum() + 0.5) / (len(labels) + 1)
    model = ToxicityModel([np.zeros(1 << HASH_BITS, np.int16) for _ in ORDERS], np.zeros(1), float(np.log(share / (1 - share))))
    if toxic.all() or not toxic.any():
        return model
    seen = np.zeros((2, len(ORDERS) << HASH_BITS), np.int32)
    for text, label in zip(texts, toxic, strict=True):
        data, ends = np.frombuffer(text, np.uint8), np.array([0, len(text)])
        for i, order in enumerate(ORDERS):
            slots = np.unique(gram_slots(data, ends, order))
            seen[int(label), slots[slots > 0] + (i << HASH_BITS)] += 1
    many = np.array([(~toxic).sum(), toxic.sum()])
    rate = (seen + 0.5) / (many[:, None] + 1)
    ratio = np.log(rate[1] / rate[0])
    pooled = seen.sum(axis=0) / many.sum()
    clear = np.abs(rate[1] - rate[0]) / np.sqrt((pooled * (1 - pooled) + 1e-4) * (1 / many).sum())
    clear[np.abs(ratio) < 1] = 0  # common n-grams say little and would slow down scoring
    chosen = np.argsort(-clear, kind="stable")[:FEATURES]
    chosen = chosen[clear[chosen] > 3]
    for number, slot in enumerate(chosen, 1):
        model.feature[slot >> HASH_BITS][slot & ((1 << HASH_BITS) - 1)] = number
    model.weight = np.zeros(len(chosen) + 1)
    scaled = np.zeros((len(texts), len(chosen) + 1), np.float32)
    for row, text in enumerate(texts):
        _, feature = model.present(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        scaled[row, feature] = 1
    scaled[:, 1:] *= ratio[chosen].astype(np.float32)
    weight, model.bias = _logistic_regression(scaled, toxic.astype(np.float32), model.bias)
    model.weight[1:] = weight[1:] * ratio[chosen]
    return model


def _logistic_regression(x: np.ndarray, y: np.ndarray, bias: float, steps: int = STEPS, decay: float = DECAY) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient descent with squared-weight decay.

    The rarer class weighs more, by the square root of what would even out the classes.
    """
    importance = np.sqrt(np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))).astype(np.float32)
    curve = 0.25 * float(importance @ ((x**2).sum(axis=1) + 1)) / len(y) + decay
    weight = ahead = np.zeros(x.shape[1], np.float32)
    bias_ahead = bias
    for step in range(steps):
        error = importance * (probability(x @ ahead + bias_ahead).astype(np.float32) - y)
        new = ahead - (x.T @ error / len(y) + decay * ahead) / curve
        new_bias = bias_ahead - float(error.mean()) / curve
        speed = step / (step + 3)
        ahead, bias_ahead = new + speed * (new - weight), new_bias + speed * (new_bias - bias)
        weight, bias = new, new_bias
    return weight, bias


def _scored(model: ToxicityModel, returned: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(data, offsets) for _, data, offsets in blocks(batch.column("text"))]
            column = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, returned), column], names=[*returned, "score"])

    return run


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Train on at most ``TRAINING_ROWS`` labelled texts (labels: doc_id, toxic) for which ``usable`` holds."""
    usable = F.lit(True) if usable is None else usable
    return train(*training_sample(docs, labels, "toxic", usable, TRAINING_ROWS))


def score(docs: DataFrame, model: ToxicityModel, with_text: bool = False) -> DataFrame:
    """Toxicity of every whole text: ``row`` (struct of the other columns of ``docs``), text if asked for, and score.

    The score runs from 0 to 1. Null and blank texts have no n-grams and get the
    low score of an empty text. Only the text is scored.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), F.col("text").cast("string"))
    returned = ["row", "text"] if with_text else ["row"]
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in returned)
    return rows.mapInArrow(_scored(model, returned), schema + ", score double")


def clean_documents(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``most``, with all their columns."""
    scored = score(docs, fit(docs, labels), with_text=True).where(F.col("score") < most)
    return scored.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scored = score(docs.select("doc_id", "text"), fit(docs, labels, ~held_out)).select("row.doc_id", "score")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
