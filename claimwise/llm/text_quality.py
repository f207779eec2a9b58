"""Quality of whole texts: a byte-level convolutional network in NumPy.

Learned filters slide over the bytes of the text. The text is taken in
overlapping chunks that together cover it from first to last byte; the strongest
answer of each filter over all chunks goes into one logistic unit, whose output is
the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.labels import probability, training_sample
from claimwise.llm.words import blocks
from claimwise.session import read_table

WIDTH = 8
FILTERS = 16
CHUNK_BYTES = 4 << 10
TRAINING_ROWS = 3000
EPOCHS = 12


@dataclass
class QualityModel:
    """``filters`` answers to each byte at each place of the window; ``output`` weighs the pooled answers."""

    filters: np.ndarray  # place in the window, byte, filter
    output: np.ndarray
    bias: float

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Answer of each filter at each byte whose window lies in ``data``."""
        size = len(data) - WIDTH + 1
        total = self.filters[0][data[:size]]
        part = np.empty_like(total)
        for place in range(1, WIDTH):
            np.take(self.filters[place], data[place : place + size], axis=0, out=part, mode="clip")
            total += part
        return total

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text."""
        texts = len(offsets) - 1
        starts = offsets[:-1] + np.arange(texts) * WIDTH
        padded = np.zeros(len(data) + texts * WIDTH, np.uint8)  # zero bytes close every text
        padded[np.arange(len(data)) + np.repeat(np.arange(texts) * WIDTH, np.diff(offsets))] = data
        ends = starts + np.diff(offsets) + 1  # windows from here on would reach into the next text
        across = np.zeros(len(padded), bool)
        across[(ends[:, None] + np.arange(WIDTH - 1)).ravel()] = True
        pooled = np.full((texts, FILTERS), -np.inf, np.float32)
        last = len(padded) - WIDTH + 1
        for low in range(0, last, CHUNK_BYTES):
            found = self.answers(padded[low : min(low + CHUNK_BYTES, last) + WIDTH - 1])
            found[across[low : low + len(found)]] = -np.inf
            first = np.searchsorted(starts, low, "right") - 1
            inside = starts[first : np.searchsorted(starts, low + len(found), "left")]
            cuts = np.maximum(inside - low, 0)
            part = slice(first, first + len(cuts))
            pooled[part] = np.maximum(pooled[part], np.maximum.reduceat(found, cuts, axis=0))
        return probability((np.tanh(pooled) * self.output).sum(axis=1) + self.bias)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit filters and output unit by stochastic gradient descent (Adam), both classes weighing the same."""
    random = np.random.default_rng(seed)
    filters = random.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32)
    model = QualityModel(filters, random.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    good = labels > 0
    if good.all() or not good.any():
        model.output[:] = 0
        model.bias = 2.0 if len(labels) and good.all() else -2.0 if len(labels) else 0.0
        return model
    importance = np.where(good, 0.5 / good.mean(), 0.5 / (~good).mean())
    padded = [np.concatenate([np.frombuffer(text, np.uint8), np.zeros(WIDTH, np.uint8)]) for text in texts]
    state = [np.zeros((2, *x.shape), np.float32) for x in (model.filters, model.output, np.zeros(1))]
    step, places = 0, np.arange(WIDTH)[:, None]
    for epoch in range(EPOCHS):
        order = random.permutation(len(texts))
        for rows in np.array_split(order, max(len(order) // 32, 1)):
            step += 1
            slopes = [np.zeros_like(model.filters), np.zeros_like(model.output), np.zeros(1, np.float32)]
            for row in rows:
                answers = model.answers(padded[row])
                at = answers.argmax(axis=0)
                pooled = np.tanh(answers[at, np.arange(FILTERS)])
                error = importance[row] * (probability(pooled @ model.output + model.bias) - good[row]) / len(rows)
                slopes[0][places, padded[row][at + places], np.arange(FILTERS)] += error * model.output * (1 - pooled**2)
                slopes[1] += error * pooled
                slopes[2] += error
            rate = 0.01 * (1 - epoch / EPOCHS)
            moves = []
            for slope, moments in zip(slopes, state, strict=True):
                moments[0] += 0.1 * (slope - moments[0])
                moments[1] += 0.01 * (slope**2 - moments[1])
                moves.append(rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6))
            model.filters -= moves[0]
            model.output -= moves[1]
            model.bias -= float(moves[2][0])
    return model


def _scored(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(data, offsets) for _, data, offsets in blocks(batch.column("text"))]
            column = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], names=["doc_id", "score"])

    return run


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Train on at most ``TRAINING_ROWS`` labelled texts (labels: doc_id, quality) for which ``usable`` holds."""
    usable = F.lit(True) if usable is None else usable
    return train(*training_sample(docs, labels, "quality", usable, TRAINING_ROWS))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and quality score (0 to 1) of every whole text; null and blank texts get that of an empty text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scored(model), "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = score(docs, fit(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
