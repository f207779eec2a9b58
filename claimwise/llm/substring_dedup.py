"""Removal of passages that an earlier document already holds, found by level-wise doubling.

Whether a long run of words repeats is settled level by level. The first level
looks at short runs; only runs that repeat at one length are extended to twice
that length, until the wanted length is reached or no candidate survives. A
long run is represented at the level below by the one shorter run inside it that
has the smallest key. Equal long runs pick equal shorter ones, so none is lost,
while only about a quarter of all positions are shuffled. Runs are compared by
64-bit keys: among a million million candidates, one run in ten million is taken
for another.

All levels are Spark groupings by key with map-side combining, so a passage that
a third of all documents share costs no more than one that two of them share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import words
from claimwise.session import checkpointed, read_table, scratch_tables

FIRST_LEVEL = 7


def level_lengths(window: int) -> list[int]:
    """Window lengths from the first level to ``window``, each about twice the one before."""
    lengths = [window]
    while lengths[0] > FIRST_LEVEL:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _lookup(lists: pa.Array, row: int, end: int, texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys stand in the list of their own text; texts count from ``row``."""
    offsets = np.asarray(lists.offsets)[row : end + 1].astype(np.int64)
    listed = np.asarray(lists.values)[offsets[0] : offsets[-1]].view(np.uint64)
    owner = np.repeat(np.arange(end - row, dtype=np.uint64), np.diff(offsets))
    tagged = np.sort(listed ^ (owner * np.uint64(0x9E3779B97F4A7C15)))
    if not len(tagged):
        return np.zeros(len(keys), bool)
    wanted = keys ^ (texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return tagged[np.minimum(np.searchsorted(tagged, wanted), len(tagged) - 1)] == wanted


def _level(below: int, length: int, above: int | None):
    """Arrow function that emits each text's windows of ``length`` that are still candidates.

    ``below`` is the length of the level before (0: none), whose repeated keys
    come in column ``seeds``. With a level ``above``, only the windows that
    represent one of its windows are emitted; at the last level all are.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            for row, data, offsets in words.blocks(batch.column("text")):
                hashes, first = words.hash_words(data, offsets)
                keys, text, word = words.windows(hashes, first, length)
                alive = np.ones(len(keys), bool)
                if below:
                    shorter, _, at = words.windows(hashes, first, below)
                    low = words.sliding_min(_placed(shorter, at, len(hashes)), length - below + 1)
                    alive = _lookup(batch.column("seeds"), row, row + len(offsets) - 1, text, low[word])
                if above is not None:
                    span = above - length + 1
                    hidden = np.where(alive, keys, np.uint64(2**64 - 1)) if below else keys
                    low = words.sliding_min(_placed(hidden, word, len(hashes)), span)
                    _, text, word = words.windows(hashes, first, above)
                    keys = low[word]
                    alive = keys != np.uint64(2**64 - 1)
                    alive[1:] &= (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                columns = [pa.array(ids[row + text[alive]]), pa.array(keys[alive].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key"])

    return candidates


def _placed(keys: np.ndarray, word: np.ndarray, size: int) -> np.ndarray:
    """Keys put at the index of their first word; places without a window get the largest key."""
    placed = np.full(size, 2**64 - 1, np.uint64)
    placed[word] = keys
    return placed


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Keys of the windows of each document that also start in a document with a smaller id.

    Returns doc_id and seeds (array of keys), only for documents that have any.
    Rows without an id or text take no part.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    lengths = [0, *level_lengths(window), None]
    found = None
    with scratch_tables(docs.sparkSession) as save:
        for below, length, above in zip(lengths, lengths[1:], lengths[2:], strict=False):
            source = texts if found is None else texts.join(found, "doc_id")
            with scratch_tables(docs.sparkSession) as save_level:
                candidates = save_level(source.mapInArrow(_level(below, length, above), "doc_id long, key long"))
                shared = candidates.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                shared = save_level(shared.where("first_id < last_id"))  # a plain join, whose hot keys Spark can split
                shared = candidates.join(shared, "key")
                if above is None:
                    shared = shared.where("doc_id > first_id")
                found = shared.groupBy("doc_id").agg(F.collect_set("key").alias("seeds"))
                found = checkpointed(found) if above is None else save(found)
    return found


def _without(window: int):
    """Arrow function that takes out every word covered by a listed window."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("seeds")
            touched = np.diff(np.asarray(lists.offsets)) > 0
            counts, removed, kept = [], [], []
            for row, data, offsets in words.blocks(batch.column("text")):
                size = len(offsets) - 1
                if touched[row : row + size].any():
                    hashes, first = words.hash_words(data, offsets)
                    keys, text, word = words.windows(hashes, first, window)
                    hit = word[_lookup(lists, row, row + size, text, keys)]
                    edges = np.zeros(len(hashes) + 1, np.int64)
                    edges[hit] += 1
                    edges[hit + window] -= 1
                    stays = np.cumsum(edges[:-1]) == 0
                raw = data.tobytes()
                for i in range(size):
                    tokens = raw[offsets[i] : offsets[i + 1]].split()
                    counts.append(len(tokens))
                    if touched[row + i]:
                        mask = stays[first[i] : first[i + 1]]
                        tokens = [tokens[k] for k in np.flatnonzero(mask)]
                    removed.append(counts[-1] - len(tokens))
                    kept.append(b" ".join(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return remove


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Documents without the passages of ``window`` words or more that an earlier document holds.

    Every word covered by a window that also starts in a document with a smaller
    doc_id goes; windows are judged on the input, not on what is left. Returns
    doc_id, n_words, n_removed and text (the kept words joined by one space).
    Null or blank texts have no words and come back empty; rows without an id
    stay whole; rows that share an id are judged alike and don't remove each
    other. Other columns of the input are not used.
    """
    found = repeated_windows(docs, window)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = F.coalesce("seeds", F.array().cast("array<long>")).alias("seeds")
    return (
        texts.join(found, "doc_id", "left")
        .select("doc_id", "text", seeds)
        .mapInArrow(_without(window), "doc_id long, n_words long, n_removed long, kept binary")
        .select("doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("text"))
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document after removal of 13-word repeats: word counts and a digest of the kept text."""
    result = remove_repeats(read_table(spark, data_dir, "documents"), window=13)
    return result.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
