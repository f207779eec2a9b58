"""Exact duplicates through an extendible-hash index in the shared folder.

The directory maps ranges of 64-bit text keys to buckets. It starts with one
bucket and doubles its depth while a bucket holds more distinct text than
allowed; only overfull buckets are split. Every bucket has one owner task, which
reads its entries in key order, chains the texts that share a key and compares
their bytes. Copies are merged before the shuffle, so a text that makes up a
third of the corpus reaches its owner once per batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.session import checkpointed, read_table

BUCKET_BYTES = 64 << 20
MOST_BUCKETS = 1 << 14  # keeps the directory below a megabyte; beyond it, buckets grow with the corpus

ENTRY = "bucket int, key long, text string, keep_id long, group_size long, ties long"
INDEX = "key long, text_sha256 string, keep_id long, group_size long, ties long"


def directory(cells: dict[int, int], depth: int, capacity: int) -> list[int]:
    """First key prefix of every bucket, from the bytes in each cell of ``depth`` leading bits."""
    sizes = np.zeros(1 << depth, np.int64)
    for prefix, size in cells.items():
        sizes[prefix] = size
    total = np.concatenate([[0], np.cumsum(sizes)])
    full, starts = [(0, 1 << depth)], []
    while full:
        low, high = full.pop()
        if total[high] - total[low] <= capacity or high - low == 1:
            starts.append(low)
        else:
            middle = (low + high) // 2
            full += [(low, middle), (middle, high)]
    return sorted(starts)


def _merge(entry: list | None, doc_id: int | None, size: int, ties: int) -> list:
    """Entry [keep_id, group_size, ties] after more copies; ties counts the rows that have the keep_id."""
    if entry is None:
        return [doc_id, size, ties]
    if entry[0] == doc_id:
        ties += entry[2]
    elif doc_id is None or (entry[0] is not None and entry[0] > doc_id):
        doc_id, ties = entry[0], entry[2]
    return [doc_id, entry[1] + size, ties]


def _collapse(starts: list[int], depth: int):
    """Arrow function that merges the equal texts of a batch and names the bucket of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, str], list] = {}
            for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "key", "text")), strict=True):
                found[key, text] = _merge(found.get((key, text)), doc_id, 1, 1)
            keys = np.array([key for key, _ in found], np.int64)
            prefix = (keys.view(np.uint64) >> np.uint64(64 - depth)).astype(np.int64)
            bucket = np.searchsorted(starts, prefix, "right") - 1
            columns = [bucket.astype(np.int32), keys, [text for _, text in found], *_columns(found.values())]
            types = [pa.int32(), pa.int64(), pa.string(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                names=["bucket", "key", "text", "keep_id", "group_size", "ties"],
            )

    return run


def _columns(entries: Iterable[list]) -> list[list]:
    return [list(x) for x in zip(*entries, strict=True)] or [[], [], []]


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of an owner task; its rows come in key order, so one chain is held at a time."""
    chain: dict[str, list] = {}
    current = None
    for batch in batches:
        done: list[tuple[int, str, list]] = []
        names = ("key", "text", "keep_id", "group_size", "ties")
        for key, text, *entry in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if key != current:
                done += [(current, x, e) for x, e in chain.items()]
                chain, current = {}, key
            chain[text] = _merge(chain.get(text), *entry)
        yield _entries(done)
    yield _entries([(current, x, e) for x, e in chain.items()])


def _entries(done: list[tuple[int, str, list]]) -> pa.RecordBatch:
    columns = [[x[0] for x in done], [sha256(x[1].encode()).hexdigest() for x in done], *_columns(x[2] for x in done)]
    types = [pa.int64(), pa.string(), *[pa.int64()] * 3]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
        names=["key", "text_sha256", "keep_id", "group_size", "ties"],
    )


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One entry per distinct text: key, text_sha256, keep_id (largest doc_id), group_size and ties.

    ``ties`` counts the rows that carry keep_id. The index is written to the
    shared folder.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("text"))
    sizes = checkpointed(keyed.groupBy("key").agg(F.max(F.octet_length("text")).alias("size")))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    capacity = max(bucket_bytes, total // MOST_BUCKETS)
    depth = max(total // capacity, 1).bit_length() + 3
    prefix = F.shiftrightunsigned("key", 64 - depth)
    cells = dict(sizes.groupBy(prefix).agg(F.sum("size")).collect())
    entries = keyed.mapInArrow(_collapse(directory(cells, depth, capacity), depth), ENTRY)
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "key")
    return checkpointed(owned.mapInArrow(_own, INDEX))


def _placed(docs: DataFrame, *more) -> DataFrame:
    index = build_index(docs)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*more, F.col("doc_id").cast("long").alias("own_id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).withColumn("kept", F.expr("own_id <=> keep_id"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without any change; null counts as
    empty. The row with the largest doc_id stays. A group whose rows all lack an
    id has a null keep_id, and rows that repeat both id and text are all marked
    as kept. Other columns of the input are not used.
    """
    found = _placed(docs.select("doc_id", "text"))
    return found.select(F.col("own_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: exactly one for each distinct text."""
    found = _placed(docs, F.struct("*").alias("row")).where("kept")
    single = found.where("ties = 1").select("row.*")
    return single.unionByName(found.where("ties > 1").dropDuplicates(["key", "text_sha256"]).select("row.*"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of identical texts of every document, and which of them stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
