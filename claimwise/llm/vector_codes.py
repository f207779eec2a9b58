"""Vectors compressed to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to whole numbers and cut into equal consecutive parts. Every
part position has a codebook that starts with the parts of the vectors with the
smallest ids and is refined in a few rounds: assign every part to its nearest
entry, then move each entry to the mean of its parts. All sums and distances are
exact, so the result depends neither on partitioning nor on the order of rows.

Nearest entries are found with a geometric near-neighbour access tree. Each node
holds some entries as split points and gives every other entry to its nearest
split point. For every split point and child it stores the range of distances
between them. A part's distances to the split points then rule out whole children:
by the triangle inequality, an entry at distance r lies within r of the part's own
distance to every split point. Distances are rounded so that a child is left out
only if all its entries are farther away than the best one so far; ties are
settled on exact whole numbers, in favour of the lower entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.session import checkpointed, read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
SPLIT_POINTS = 8
LEAF = 24
BLOCK_ROWS = 4096


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry; exact, as all numbers stay below 2**53."""
    return (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)


def largest_component(width: int) -> int:
    """Components up to this size have exact squared distances over ``width`` places."""
    return int((2**50 / max(width, 1)) ** 0.5)


@dataclass
class Node:
    """Entries ``members`` (ascending); an inner node compares parts with them, then visits the children.

    ``low`` and ``high`` bound the distances from each split point (row) to the entries of each child (column).
    """

    members: np.ndarray
    children: list[Node] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def build(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """The tree over ``entries``; split points are chosen far apart from each other."""
    members = np.arange(len(entries)) if members is None else members
    if len(members) <= LEAF:
        return Node(members)
    distances = squared_distances(entries[members], entries[members])
    chosen = [0]
    while len(chosen) < SPLIT_POINTS:
        nearest = distances[chosen].min(axis=0)
        if not nearest.any():
            return Node(members)  # only copies of the split points are left
        chosen.append(int(nearest.argmax()))
    chosen = np.sort(chosen)
    rest = np.setdiff1d(np.arange(len(members)), chosen)
    owner = distances[np.ix_(rest, chosen)].argmin(axis=1)
    groups = [rest[owner == i] for i in range(len(chosen)) if (owner == i).any()]
    roots = np.sqrt(distances[chosen])
    low = np.stack([roots[:, group].min(axis=1) for group in groups], axis=1)
    high = np.stack([roots[:, group].max(axis=1) for group in groups], axis=1)
    return Node(members[chosen], [build(entries, members[group]) for group in groups], low, high)


def nearest_entries(tree: Node, entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part (the lower one of a tie), and its squared distance."""
    number = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.inf)

    def visit(node: Node, rows: np.ndarray) -> None:
        distances = squared_distances(parts[rows], entries[node.members])
        first = distances.argmin(axis=1)
        found, entry = distances[np.arange(len(rows)), first], node.members[first]
        better = (found < best[rows]) | ((found == best[rows]) & (entry < number[rows]))
        best[rows[better]], number[rows[better]] = found[better], entry[better]
        if not node.children:
            return
        roots = np.sqrt(distances)[:, :, None]
        beyond = np.maximum(roots - node.high, node.low - roots).max(axis=1)
        slack = 1e-9 * (roots.max(axis=1) + node.high.max(axis=0) + 1)
        for i, child in enumerate(node.children):
            near = beyond[:, i] - slack[:, i] <= np.sqrt(best[rows])
            if near.any():
                visit(child, rows[near])

    for start in range(0, len(parts), BLOCK_ROWS):
        visit(tree, np.arange(start, min(start + BLOCK_ROWS, len(parts))))
    return number, best.astype(np.int64)


def _whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of one batch, each component scaled and rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.floor(values.astype(np.float64) * SCALE)


def _assigned(vectors: np.ndarray, codebooks: np.ndarray, trees: list[Node]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts, their nearest entries and squared distances."""
    for entries, tree, parts in zip(codebooks, trees, np.split(vectors, len(codebooks), axis=1), strict=True):
        yield parts, *nearest_entries(tree, entries, parts)


def _part_sums(codebooks: np.ndarray):
    """Per partition: number and sum of the parts assigned to each entry of each codebook."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, size, width = codebooks.shape
        trees = [build(entries) for entries in codebooks]
        counts, sums = np.zeros((positions, size), np.int64), np.zeros((positions, size, width), np.int64)
        for batch in batches:
            vectors = _whole_numbers(batch.column("vector"), positions * width)
            for position, (parts, entry, _) in enumerate(_assigned(vectors, codebooks, trees)):
                counts[position] += np.bincount(entry, minlength=size)
                np.add.at(sums[position], entry, parts.astype(np.int64))
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def _coded(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build(entries) for entries in codebooks]
        for batch in batches:
            vectors = _whole_numbers(batch.column("vector"), codebooks.shape[0] * codebooks.shape[2])
            found = list(_assigned(vectors, codebooks, trees))
            code = np.stack([entry for _, entry, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, _, distance in found)
            columns = [pa.array([row.tobytes().hex() for row in code], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns], names=["vec_id", "label", "code", "error"])

    return run


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) of whole numbers for ``vectors`` (vec_id, vector).

    Each round sends one row per entry and part position to the driver, however many vectors there are.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    start = np.floor(np.array([row.vector for row in first], np.float64) * SCALE)
    codebooks = np.stack(np.split(start, parts, axis=1))
    width = codebooks.shape[2]
    sums = [f"s{i}" for i in range(width)]
    schema = ", ".join(f"{name} long" for name in ["part", "entry", "n", *sums])
    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(_part_sums(codebooks), schema).groupBy("part", "entry")
        for row in found.agg(F.sum("n").alias("n"), *(F.sum(s).alias(s) for s in sums)).collect():
            codebooks[row.part, row.entry] = [row[s] // row.n for s in sums]
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """The code of every vector (vec_id, embedding, label) and the error that it makes.

    Columns: vec_id, code (two hex digits a part), error (squared distance to the
    entries), label_error (sum of the errors of all vectors with the label; NULL
    labels count together) and codebooks_sha256.

    Vectors that are NULL or hold NULL, NaN or infinite components are left out. The
    first vector by id sets the length, which must be a multiple of the number of
    parts. Vectors of another length, or too large for exact distances, keep their
    row, but have no code and no error. Repeated ids and vectors all count. An
    empty table gives no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.col("label").cast("long").alias("label"))
    rows = rows.where(usable(F.col("vector")))
    shortest = rows.where(F.size("vector") > 0).orderBy("vec_id", "vector").select(F.size("vector").alias("length")).first()
    length = shortest.length if shortest else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    most = largest_component(length // PARTS) / SCALE
    fits = (F.size("vector") == length) & F.forall("vector", lambda x: F.abs(x) < most)
    schema = "vec_id long, label long, code string, error long"
    if not length:
        empty = rows.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
        return _with_label_errors(empty, None)
    codebooks = train(rows.where(fits), PARTS)
    coded = rows.where(fits).mapInArrow(_coded(codebooks), schema)
    others = rows.where(~fits).select("vec_id", "label", F.lit(None).alias("code"), F.lit(None).alias("error"))
    return _with_label_errors(checkpointed(coded.union(others)), codebooks_digest(codebooks))


def _with_label_errors(coded: DataFrame, digest: str | None) -> DataFrame:
    labels = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_codes(read_table(spark, data_dir, "embeddings"))
