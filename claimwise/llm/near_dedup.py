"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

Every document becomes a set of word shingles and a sketch of as many values as
the banding has coordinates. In each round every shingle is hashed to one coordinate and a value, and
an empty coordinate takes the smallest value that falls on it. Later rounds only
serve what is still empty, and a second series of rounds serves one coordinate
each, so all are sure to fill. Two sketches agree at a coordinate with a
probability equal to the similarity of the sets, as for independent min-hashes,
but a long document needs only a few rounds.

Equal sets are one node from the start. Documents that agree on a whole band of
coordinates meet under its key and are compared with the earliest of them only,
so a group of copies costs one comparison each. Where a key still holds more than
one component afterwards, pairs across components whose sketches are close
enough are compared too. For these documents a sketch of many more coordinates is
made: without it, a text just below the limit would be compared with every member
of a large group. All links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import words
from claimwise.llm.components import connected_components
from claimwise.session import checkpointed, read_table, scratch_tables

MARGIN = 5  # standard deviations by which a sketch may understate the similarity of a pair
EMPTY = np.uint64(2**64 - 1)
FINE_COORDINATES = 4096
FINE_TEXTS = 256  # fine sketches made at a time


def banding(percent: int) -> tuple[int, int]:
    """Number of bands, and of coordinates in each, that finds pairs of ``percent`` similarity or more.

    A pair at 85 % misses all bands with a probability of 4 in 100,000, one at 80 % of 4 in a billion.
    """
    return (32, 8) if percent >= 85 else (64, 6)


def shingle_keys(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's word shingles and the text of each, in order of texts; case of A-Z is ignored.

    A text with fewer than ``size`` words has one shingle of all its words.
    """
    hashes, first = words.hash_words(data, offsets, fold_case=True)
    keys, text, _ = words.windows(hashes, first, size)
    counts = np.diff(first)
    more = [(keys, text)]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            own = hashes[first[short][:, None] + np.arange(length)].ravel()
            more.append((words.windows(own, np.arange(len(short) + 1) * length, length)[0], short))
    keys, text = (np.concatenate(x) for x in zip(*more, strict=True))
    order = np.argsort(text, kind="stable")
    return keys[order], text[order]


def sketch(keys: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Sketches of ``texts`` sets by rounds of hashed placement; sets without elements stay empty."""
    values = np.full(texts * size, EMPTY)
    for turn in range(2 * size):
        if not len(keys):
            break
        hashed = words.mix(keys + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 2**64 - 1))
        place = (hashed >> np.uint64(40)).astype(np.int64) % size if turn < size else turn - size
        slot = text * size + place
        free = values[slot] >= np.uint64(turn << 40)
        value = (hashed & np.uint64(2**40 - 1)) | np.uint64(turn << 40)
        np.minimum.at(values, slot[free], value[free])
        members = np.unique(text) if turn % 8 < 2 or len(keys) < 5000 else None
        if members is not None:
            unfinished = np.zeros(texts, bool)
            unfinished[members] = (values.reshape(texts, size)[members] == EMPTY).any(axis=1)
            left = unfinished[text]
            keys, text = keys[left], text[left]
    return values.reshape(texts, size)


def _short_form(values: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, 16 coordinates to a number."""
    short = (words.mix(values) & np.uint64(15)).reshape(len(values), -1, 16)
    return (short << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], pa.array(matrix.ravel().view(np.int64)))


def _fine_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short form of a sketch of ``FINE_COORDINATES`` for each set."""
    for batch in batches:
        for start in range(0, len(batch), FINE_TEXTS):
            part = batch.slice(start, FINE_TEXTS)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column("shingles")]
            text = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            values = sketch(np.concatenate(sets), text, len(sets), FINE_COORDINATES)
            yield pa.RecordBatch.from_arrays([part.column("node"), _rows(_short_form(values))], names=["node", "fine"])


def _sketched(size: int, bands_of: tuple[int, int]):
    """Arrow function: set size, set digest, band keys and a short form of the sketch for each text."""
    n_bands, band_rows = bands_of
    coordinates = n_bands * band_rows
    weights = np.random.default_rng(5).integers(1, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.blocks(batch.column("text")):
                texts = len(offsets) - 1
                keys, text = shingle_keys(data, offsets, size)
                ends = np.searchsorted(text, np.arange(texts + 1))
                sets = [np.unique(keys[ends[i] : ends[i + 1]]) for i in range(texts)]
                values = sketch(keys, text, texts, coordinates)
                bands = words.mix((values * weights).reshape(texts, n_bands, band_rows).sum(axis=2))
                lists = [_rows(x) for x in (bands, _short_form(values))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, texts),
                        batch.column("text_key").slice(row, texts),
                        pa.array([_digest(x) for x in sets], pa.int64()),
                        pa.array([len(x) for x in sets], pa.int64()),
                        *lists,
                    ],
                    names=["doc_id", "text_key", "node", "n_shingles", "bands", "bits"],
                )

    return run


def _digest(keys: np.ndarray) -> int:
    return int(words.mix(np.array([words.mix(keys).sum(dtype=np.uint64) + np.uint64(len(keys))])).view(np.int64)[0])


def _sets(size: int):
    """Arrow function: the digest of each text's set and the set itself as sorted 64-bit keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.blocks(batch.column("text")):
                keys, text = shingle_keys(data, offsets, size)
                ends = np.searchsorted(text, np.arange(len(offsets)))
                sets = [np.unique(keys[ends[i] : ends[i + 1]]) for i in range(len(offsets) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())],
                    names=["node", "shingles"],
                )

    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles"), strict=True):
            keys = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), node, np.int64)), pa.array(keys)], names=["node", "shingle"])


def _similar(percent: int):
    """Arrow function that keeps the pairs whose full sets reach ``percent`` of similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(_similar(percent), "a long, b long")


def _differing(x: Column, y: Column) -> Column:
    """Number of coordinates at which two numbers of short sketches differ."""
    bits = x.bitwiseXOR(y)
    folded = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 2))
    return F.bit_count(folded.bitwiseAND(F.lit(0x1111111111111111)))


def _unlike(short_sketches: int) -> Column:
    """Number of coordinates at which the short sketches of x and y differ."""
    return reduce(lambda x, y: x + y, (_differing(F.col("x.bits")[i], F.col("y.bits")[i]) for i in range(short_sketches)))


def most_unlike(percent: int, coordinates: int | None = None) -> int:
    """Coordinates at which the short sketches of a pair of ``percent`` similarity may differ."""
    n_bands, band_rows = banding(percent)
    coordinates, likeness = coordinates or n_bands * band_rows, percent / 100
    agree = likeness + (1 - likeness) / 16
    least = coordinates * agree - MARGIN * (coordinates * agree * (1 - agree)) ** 0.5
    return int(coordinates - least)


def _own_shingles(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Number of shingles of each node in ``rows`` that no other node there has: node and own."""
    elements = sets.join(rows.select("node").distinct(), "node").select("node", "shingles").mapInArrow(_elements, "node long, shingle long")
    holders = elements.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    return holders.where("node = last").groupBy("node").agg(F.count("*").alias("own"))


def _across(
    members: DataFrame, component: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pairs under one key that lie in different components and can be similar enough.

    Their sketches must be close, and the shingles that each shares with any other
    candidate must suffice for the similarity. The second test is exact. It spares
    the comparisons within a large group of texts that each have edits of their own.
    """
    placed = members.join(component, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = save(placed.join(mixed.select("key"), "key"))
    known = nodes.select("node", "bands", "bits", "n_shingles").join(_own_shingles(placed, sets), "node", "left")
    known = known.withColumn("common", F.col("n_shingles") - F.coalesce("own", F.lit(0))).drop("own")
    candidates = sets.join(placed.select("node").distinct(), "node").select("node", "shingles").dropDuplicates(["node"])
    fine = save(candidates.mapInArrow(_fine_sketches, "node long, fine array<long>"))
    rows = placed.join(known, "node").join(fine, "node")
    n_bands, band_rows = banding(percent)
    near = _unlike(n_bands * band_rows // 16) <= most_unlike(percent)
    enough = F.least("x.common", "y.common") * (100 + percent) >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    unlike = F.aggregate(F.zip_with("x.fine", "y.fine", _differing), F.lit(0), lambda total, part: total + part)
    nearer = unlike <= most_unlike(percent, FINE_COORDINATES)
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.key")
    other = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    pairs = rows.alias("x").join(rows.alias("y"), other & enough & near & once & nearer)
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or by way of others.

    Returns doc_id, text_key (xxhash64 of the text), n_shingles, component_id
    (smallest doc_id of the group) and kept, for every row of ``docs``. Null and
    blank texts have no shingles and stand alone; rows without an id stand alone
    too, with a null component_id, and are kept. Rows that repeat an id are told apart by
    text; of such rows in one group a single text is kept. Other columns of
    the input are not used.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    with scratch_tables(docs.sparkSession) as save:
        schema = "doc_id long, text_key long, node long, n_shingles long, bands array<long>, bits array<long>"
        sketches = save(texts.mapInArrow(_sketched(size, banding(percent)), schema))
        nodes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("node")
        same = (F.first(name).alias(name) for name in ("n_shingles", "bands", "bits"))
        nodes = save(nodes.agg(F.min("doc_id").alias("doc"), *same))
        links = _linked(texts, nodes, percent, size, save)
        component = save(connected_components(links, save))
        found = nodes.select("node", "doc").join(component, "node", "left")
        found = found.withColumn("component", F.coalesce("component", "node"))
        groups = found.groupBy("component").agg(F.min(F.struct("doc", "node")).alias("least"))
        found = found.join(groups, "component").select("node", F.col("least.doc").alias("first_id"), F.col("least.node").alias("stays"))
        rows = sketches.select("doc_id", "text_key", "node", "n_shingles").join(found, "node", "left")
        alone = F.expr("n_shingles = 0 or doc_id is null")
        return checkpointed(
            rows.select(
                "doc_id",
                "text_key",
                "n_shingles",
                F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
                (alone | F.expr("doc_id = first_id and node = stays")).alias("kept"),
            )
        )


def _linked(
    texts: DataFrame, nodes: DataFrame, percent: int, size: int, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Confirmed links between nodes (a, b), enough of them to connect every group."""
    keys = nodes.select("node", "doc", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = save(keys.join(hubs, "key").select("key", "node", "doc", "hub"))
    named = nodes.select(F.col("node").alias("b"), F.col("doc").alias("hub"))
    spokes = members.select(F.col("node").alias("a"), "hub").distinct().join(named, "hub").where("a <> b").select("a", "b")
    shared = texts.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id").select("text")
    sets = save(shared.mapInArrow(_sets(size), "node long, shingles binary"))
    links = save(_confirmed(spokes, sets, percent))
    first = save(connected_components(links, save))
    across = save(_across(members.select("key", "node"), first, nodes, sets, percent, save))
    return save(links.union(_confirmed(across, sets, percent)))


def without_near_copies(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one text for each group of near-duplicates."""
    found = near_duplicates(docs, percent, size).where("kept")
    kept = found.select(F.struct("doc_id", "text_key").alias("place")).distinct()
    place = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    return docs.select(F.struct("*").alias("row"), place.alias("place")).join(kept, "place").select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document at 85 % similarity of five-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), percent=85, size=5)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
