"""Labelled texts for training, and probabilities from scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most_rows: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``most_rows`` labelled texts, whole whatever their length, and their labels.

    Chosen by a hash of doc_id among the rows of ``labels`` for which ``usable``
    holds, so reruns agree. An id with contradicting labels is left out. Only the
    chosen ids are broadcast, which the row limit bounds.
    """
    known = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
    known = known.agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).select("doc_id", "label")
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(most_rows).select("text", "label").collect()
    return [row.text.encode() for row in rows], np.array([row.label for row in rows], np.float64)


def probability(scores: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))
