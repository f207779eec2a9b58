"""Packing of documents into training sequences by conflict-constrained best fit.

Documents are dealt into groups of bounded size, each packed by one task. Bins
stand in order of the room they have left and carry two bitmaps: the sources and
the duplicate clusters they hold. A document goes to the tightest bin with enough
room that holds neither its source nor its cluster; the search starts at the first
bin that has the room and goes on to the next larger one until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.mixing import word_count
from claimwise.session import checkpointed, read_table

GROUP_ROWS = 8192


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, largest items first; source and cluster are bitmaps with the item's own bit (0: none)."""
    bins: list[int] = [0] * len(sizes)
    held: list[list[int]] = []
    order: list[tuple[int, int]] = []  # room left and number of every open bin
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(order, (sizes[item], -1))
        while at < len(order) and (held[order[at][1]][0] & sources[item] or held[order[at][1]][1] & clusters[item]):
            at += 1
        room, number = order.pop(at) if at < len(order) else (capacity, len(held))
        if number == len(held):
            held.append([0, 0])
        held[number][0] |= sources[item]
        held[number][1] |= clusters[item]
        bins[item] = number
        if room > sizes[item]:
            insort(order, (room - sizes[item], number))
    return bins


def _bits(values: pd.Series) -> list[int]:
    """One bit for every value that occurs more than once; null conflicts with nothing."""
    often = values[values.duplicated(keep=False) & values.notna()].unique()
    bit = {value: 1 << i for i, value in enumerate(often)}
    return [bit.get(value, 0) for value in values]


def _packed(capacity: int):
    def run(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["doc_id", "row"], ignore_index=True)
        whole, rest = docs["size"] // capacity, docs["size"] % capacity
        last = docs[rest > 0].assign(part=whole[rest > 0], n_words=rest[rest > 0])
        last["bin"] = best_fit(last["n_words"].tolist(), _bits(last["source"]), _bits(last["cluster"]), capacity)
        full = docs.loc[docs.index.repeat(whole)]
        full = full.assign(part=full.groupby(level=0).cumcount(), n_words=capacity)
        full["bin"] = range(int(last["bin"].max() + 1) if len(last) else 0, int(last["bin"].max() + 1 if len(last) else 0) + len(full))
        out = pd.concat([last, full])
        out["start_word"] = out["part"] * capacity
        return out[["doc_id", "group", "bin", "part", "start_word", "n_words"]]

    return run


def pack(docs: DataFrame, capacity: int = 2048, cluster: str | None = None) -> DataFrame:
    """Assign the words of every document to sequences of ``capacity`` words.

    No sequence holds two documents of one source or of one duplicate cluster.
    ``cluster`` names the column with the cluster; without it, equal texts are one.
    Longer documents fill sequences of their own, and what is left of them is
    packed like a document. Returns one row per document and sequence: doc_id,
    sequence_id, part, start_word and n_words. Null and blank texts take no room
    and have no row; a null source or cluster conflicts with nothing. Rows that
    repeat an id are packed separately. Other columns are not used.
    """
    key = F.col(cluster).cast("string") if cluster else F.xxhash64("text").cast("string")
    sized = checkpointed(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.col("source").cast("string").alias("source"),
            key.alias("cluster"),
            word_count().alias("size"),
        ).where("size > 0")
    )
    groups = sized.count() // GROUP_ROWS + 1
    dealt = sized.withColumn("group", F.pmod(F.xxhash64("doc_id", "row"), F.lit(groups)))
    schema = "doc_id long, group long, bin long, part long, start_word long, n_words long"
    packed = dealt.groupBy("group").applyInPandas(_packed(capacity), schema)
    sequence = F.concat_ws("-", "group", "bin").alias("sequence_id")
    return packed.select("doc_id", sequence, "part", "start_word", "n_words")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 words."""
    return pack(read_table(spark, data_dir, "documents"), capacity=2048)
