"""The tree of shared openings against a plain one built turn by turn. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from claimwise.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, place_of_birth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All rows by the plain definition, from the turns of each conversation."""
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, members in nodes.items():
        below = [other for other in nodes if other[: len(node)] == node]
        words = {other: len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) if other else 0 for other in below}
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        rows.add((
            min(members),
            len(node),
            min(nodes[node[:-1]]) if node else None,
            len(members),
            sum(len(other) == len(node) + 1 for other in below),
            sum(not any(len(o) == len(other) + 1 and o[:-1] == other for o in below) for other in below),
            sum((len(nodes[other]) - 1) * words[other] for other in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.fixture(params=["true", "false"])
def ranges(spark, request):
    """Run over one range of paths, then over many, which share nodes at their borders."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, request.param)
    yield
    spark.conf.unset(setting)


def test_tree_matches_plain_definition(spark, ranges):
    choice = random.Random(3)
    texts = ["a b", "hello  there\tyou", "", "one"]
    conversations = {}
    for conv in range(300):
        length = choice.choice([1, 2, 3, 3, 5, 9])
        turns = [(choice.choice(["user", "assistant"]) if depth else "user", choice.choice(texts[: 4 if depth % 2 else 2])) for depth in range(length)]
        conversations[conv * 7 - 300] = turns if conv % 3 else [("user", "a b"), ("assistant", "one")]
    rows = [(c, t, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", "x")]
    choice.shuffle(rows)
    turns = prefix_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA))
    conversations[5000] = []
    turns = turns.unionByName(spark.createDataFrame([(5000,)], "conv_id long"), allowMissingColumns=True)
    found = prefix_trie.prefix_trie(turns).collect()
    expected = plain_tree(conversations)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_odd_conversations(spark):
    assert prefix_trie.prefix_trie(prefix_trie.numbered_turns(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(1, None, "user", "first", ""), (1, 0, "user", "second", ""), (1, 0, "user", "second", ""), (2, 5, "user", "first", ""), (3, 1, "us", "erfirst", "")]
    found = prefix_trie.prefix_trie(prefix_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, 0, 3), (1, 1, 2), (1, 2, 1), (1, 3, 1), (3, 1, 1)]


def test_extents_from_the_sparse_table():
    values = np.random.default_rng(1).integers(0, 5, 77)
    table = prefix_trie.RangeMinimum(values)
    for start in range(78):
        for least in range(1, 6):
            right = next((i for i, v in enumerate(values[start:]) if v < least), len(values) - start)
            assert table.reach(np.array([start]), np.array([least]), 1)[0] == right
            if start < 77:
                left = next((i for i, v in enumerate(values[start::-1]) if v < least), start + 1)
                assert table.reach(np.array([start]), np.array([least]), -1)[0] == left
    first, last = np.triu_indices(77)
    assert (table.between(first, last) == [values[a : b + 1].min() for a, b in zip(first, last, strict=True)]).all()
