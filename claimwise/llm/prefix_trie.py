"""The tree of shared openings of conversations: which begin alike, for how many turns, and what sharing them saves.

Every turn becomes a fixed-length key of its role and text, so a conversation is
one string, its path, and conversations that begin alike are neighbours once the
paths are sorted. Spark groups equal paths, sorts the others by range, and each
task works on one range:

* the number of turns that each path shares with the one before it goes into a
  sparse table of range minima;
* every prefix that a path is the first to have is a node. Its extent is found on
  its own: two binary searches over the sparse table give the first and the last
  path that share it. Running totals and range minima over the extent give the
  node's numbers, so no node needs its ancestors or descendants.

Only the nodes along the first and the last path of a range can go on in the
neighbouring ranges. Their parts are added up afterwards; what two neighbouring
ranges both counted is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.session import checkpointed, scratch_tables

KEY = 32  # hexadecimal digits of a turn's key
WORD = r"[^\x20\x09-\x0D]+"
NO_MEMBER = np.iinfo(np.int64).max
PARTIAL = "node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
RANGE = PARTIAL + ", path string, words array<long>"
NUMBERS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place in the conversation, from 1.

    Order is by turn, NULL first, then role and text. NULL roles and texts are empty.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.withColumn("place", F.row_number().over(in_order)).drop("turn")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id, path (the keys of its turns in order) and words (of each turn).

    A row of ``turns`` (conv_id, place, role, text) without a place says only that
    the conversation exists; one without turns has an empty path.
    """
    key = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    turn = F.struct("place", key.alias("key"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    keyed = turns.where("conv_id IS NOT NULL").select("conv_id", F.when(F.col("place").isNotNull(), turn).alias("turn"))
    ordered = keyed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.array_join(F.col("turns.key"), "").alias("path"), F.col("turns.words").alias("words"))


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from rows sorted by path and conversation.

    Reads the rows as a stream: a path that very many conversations share costs no memory.
    """
    names = ["path", "words", "conv_id", "n_convs", "ends_sha256"]
    path, words, first, count, digest = None, None, 0, 0, None

    def finished() -> list:
        return [] if path is None else [(path, words, first, count, digest.hexdigest())]

    for batch in batches:
        done = []
        paths, ids = batch.column("path"), batch.column("conv_id")
        if not len(ids):
            continue
        codes = paths.dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(codes)], strict=True):
            members = ids.slice(start, end - start).to_pylist()
            if paths[start].as_py() != path:
                done += finished()
                path, words, first, count, digest = paths[start].as_py(), batch.column("words")[start].as_py(), members[0], 0, hashlib.sha256()
            digest.update((("," if count else "") + ",".join(map(str, members))).encode())
            count += len(members)
        yield _table(done, names, [pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()])
    yield _table(finished(), names, [pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()])


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


class RangeMinimum:
    """Minimum of any run of ``values`` from a table of the minima of all runs of 1, 2, 4, ... places."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= self.size:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of the places ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for i in np.unique(level):
            rows = level == i
            found[rows] = np.minimum(self.levels[i][first[rows]], self.levels[i][last[rows] - (1 << i) + 1])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far each search gets from ``start`` in direction ``step`` (1 or -1) over values of at least ``least``.

        ``start`` is the first place to test; the result is the number of places passed.
        """
        passed = np.zeros(len(start), np.int64)
        for i in reversed(range(len(self.levels))):
            width = 1 << i
            run = start + passed if step > 0 else start - passed - width + 1
            inside = (run >= 0) & (run + width <= self.size)
            good = inside.copy()
            good[inside] = self.levels[i][run[inside]] >= least[inside]
            passed[good] += width
        return passed


def _shared_turns(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each path shares with the one before it; the first path shares none."""
    shared = np.zeros(len(lengths), np.int64)
    both = np.minimum(lengths[1:], lengths[:-1])
    total = np.cumsum(both)
    place = np.arange(total[-1] if len(total) else 0) - np.repeat(total - both, both)
    same = keys[np.repeat(starts[1:], both) + place] == keys[np.repeat(starts[:-1], both) + place]
    misses = np.where(same, NO_MEMBER, place)
    some = np.flatnonzero(both)
    if len(some):
        shared[some + 1] = np.minimum(np.minimum.reduceat(misses, (total - both)[some]), both[some])
    return shared


def _node_names(path: str) -> np.ndarray:
    """A name for each prefix of a path, from the empty one on; equal wherever the prefix is found."""
    digest, names = hashlib.sha256(), []
    for start in range(0, len(path) + 1, KEY):
        names.append(digest.hexdigest())
        digest.update(path[start : start + KEY].encode())
    return np.array(names, object)


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of sorted paths, and its first and last path."""
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    if not table.num_rows:
        return
    paths = table.column("path").to_pylist()
    lengths = np.array([len(p) for p in paths], np.int64) // KEY
    starts = np.cumsum(lengths) - lengths
    keys = np.frombuffer("".join(paths).encode(), f"S{KEY}")
    words = np.concatenate([[0], np.cumsum(np.array([w for row in table.column("words").to_pylist() for w in row], np.int64))])
    members, convs = table.column("n_convs").to_numpy(), table.column("conv_id").to_numpy()
    ends = np.array(table.column("ends_sha256").to_pylist(), object)

    def words_until(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return words[starts[row] + depth] - words[starts[row]]

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    size = len(paths)
    every = np.arange(size)
    shared = _shared_turns(keys, starts, lengths)
    own = lengths - shared
    own[0] += 1  # the first path also brings the root
    row = np.repeat(every, own)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own) + np.repeat(lengths - own + 1, own)

    minima = RangeMinimum(shared)
    low = row - minima.reach(row, np.maximum(depth, 1), -1) * (depth > 0)
    low = np.where(depth > 0, low, 0)
    high = np.where(depth > 0, row + minima.reach(row + 1, np.maximum(depth, 1), 1), size - 1)
    smallest = RangeMinimum(convs)
    all_words = words_until(every, lengths)
    before = words_until(low, np.maximum(depth - 1, 0))
    count = running(members)
    n_convs = count[high + 1] - count[low]
    spoken = running(members * all_words)
    new_words = running(all_words - words_until(every, shared))
    distinct = new_words[high + 1] - new_words[low + 1] + all_words[low] - before
    saved = spoken[high + 1] - spoken[low] - n_convs * before - distinct
    leaf = running(np.append(shared[1:] < lengths[:-1], True))
    # A path below the first of a node's extent opens a new child where it shares exactly the node's turns.
    branch = np.lexsort((every, shared))
    ordered = shared[branch] * (size + 1) + branch
    children = np.searchsorted(ordered, depth * (size + 1) + high, "right") - np.searchsorted(ordered, depth * (size + 1) + low, "right")
    children += lengths[low] > depth

    parent_depth = np.maximum(depth - 1, 0)
    parent_low = np.where(parent_depth > 0, row - minima.reach(row, np.maximum(parent_depth, 1), -1), 0)
    parent_high = np.where(parent_depth > 0, row + minima.reach(row + 1, np.maximum(parent_depth, 1), 1), size - 1)
    parent_conv = np.where(depth > 0, smallest.between(parent_low, parent_high), NO_MEMBER)

    # Only prefixes of the first and of the last path can go on beyond the range.
    first_names, last_names = _node_names(paths[0]), _node_names(paths[-1])

    def name(depth: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        last = np.where(high == size - 1, last_names[np.minimum(depth, lengths[-1])], None)
        return np.where(low == 0, first_names[np.minimum(depth, lengths[0])], last)

    names = name(depth, low, high)
    parents = np.where(depth > 0, name(parent_depth, parent_low, parent_high), None)
    final = np.where(lengths[low] == depth, ends[low], NO_ENDS)
    none = np.full(len(row), None, object)
    columns = [names, parents, depth, smallest.between(low, high), parent_conv, n_convs, children, leaf[high + 1] - leaf[low], saved, final, none, none]
    schema = _schema()
    arrays = [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)]
    arrays[4] = pa.array(parent_conv, pa.int64(), mask=parent_conv == NO_MEMBER)
    yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    for place in (0, size - 1):
        ending = {"path": [paths[place]], "words": [words[starts[place] : starts[place] + lengths[place] + 1] - words[starts[place]]]}
        yield pa.RecordBatch.from_arrays([pa.array(ending.get(f.name, [None]), f.type) for f in schema], schema=schema)


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split(" ") for column in RANGE.split(", "))])


def _double_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the nodes that go on from one range into the next.

    The rows are the first and last paths of all ranges in order. Along the turns
    that a range's last path shares with the next range's first, both ranges
    counted each node as new.
    """
    last, position = None, 0
    names = ["node", "depth", *NUMBERS[1:]]
    for batch in batches:
        rows = []
        for path, words in zip(batch.column("path").to_pylist(), batch.column("words").to_pylist(), strict=True):
            if position % 2 == 0 and last is not None:
                common = 0
                while last[common * KEY : (common + 1) * KEY] == path[common * KEY : (common + 1) * KEY] != "":
                    common += 1
                depths = list(range(common + 1))
                continued = -1 if len(last) == common * KEY else 0
                for depth, name in zip(depths, _node_names(path[: common * KEY]), strict=True):
                    rows.append((name, depth, -1 if depth < common else 0, continued, words[common] - words[max(depth - 1, 0)]))
            last, position = path, position + 1
        yield _table(rows, names, [pa.string(), *[pa.int64()] * 4])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (see ``conversation_paths``), from the empty one on.

    A node of depth d stands for the first d turns (role and text) of its members,
    the conversations that begin with them. Columns: conv_id (smallest member),
    depth, parent_conv_id (that of the node one turn shorter; NULL for the root),
    n_convs (members), n_children, n_leaves (childless nodes below it, itself
    included), saved_tokens (over the node and all below it: members but one, times
    the words of the last turn) and ends_sha256 (of the decimal ids, ascending and
    joined by commas, of the members that end here).

    Conversations with equal turns all count. Turns without a conv_id are left out.
    Without conversations there is no node.
    """
    with scratch_tables(turns.sparkSession) as save:
        members = conversation_paths(turns).repartition("path").sortWithinPartitions("path", "conv_id")
        grouped = save(members.mapInArrow(_grouped, "path string, words array<long>, conv_id long, n_convs long, ends_sha256 string"))
        found = save(grouped.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_range_nodes, RANGE))
        borders = found.where("path IS NOT NULL").select("path", "words").repartition(1).sortWithinPartitions("path")
        twice = borders.mapInArrow(_double_counts, "node string, depth long, n_children long, n_leaves long, saved_tokens long")
        nodes = found.where("path IS NULL")
        whole = nodes.where("node IS NOT NULL").select(*(c.split(" ")[0] for c in PARTIAL.split(", "))).unionByName(twice, allowMissingColumns=True)
        ends = F.coalesce(F.max(F.nullif("ends_sha256", F.lit(NO_ENDS))), F.lit(NO_ENDS))
        whole = save(
            whole.groupBy("node", "depth").agg(
                F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
                *(F.sum(c).alias(c) for c in NUMBERS), ends.alias("ends_sha256"),
            )
        )
        columns = ["parent", "depth", "conv_id", "parent_conv_id", *NUMBERS, "ends_sha256"]
        every = nodes.where("node IS NULL").select(columns).union(whole.select(columns))
        parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("whole_parent"))
        below = every.where("parent IS NOT NULL").join(parents, "parent").withColumn("parent_conv_id", F.col("whole_parent"))
        result = ["conv_id", "depth", "parent_conv_id", *NUMBERS, "ends_sha256"]
        return checkpointed(every.where("parent IS NULL").select(result).union(below.select(result)))
