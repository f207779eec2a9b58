import random
import re
from math import exp, lgamma, log

import numpy as np
import pytest

from claimwise.llm import near_dedup
from claimwise.llm.components import connected_components
from claimwise.llm.near_dedup import FINE_COORDINATES, banding, most_unlike, near_duplicates, sketch
from claimwise.session import checkpointed

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows, percent):
    sets = [shingles(text) for _, text in rows]
    group = [doc_id for doc_id, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                linked = a and b and 100 * len(a & b) >= percent * len(a | b)
                if linked and group[j] < group[i]:
                    group[i], changed = group[j], True
    return {doc_id: (len(s), g, g == doc_id) for (doc_id, _), s, g in zip(rows, sets, group, strict=True)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a chain of ever more edited copies, exact copies, short, blank and missing texts."""
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(3000)]
    out = []
    for _ in range(25):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            out.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    out += ["Hello", "hello", "HELLO there", "hello there", None, "", " \n", "É", "é", out[0].upper()]
    rng.shuffle(out)
    return [(i * 3 + 1, text) for i, text in enumerate(out)]


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_brute_force(spark, rows, percent):
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, node int, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, percent).collect()}
    assert got == by_hand(rows, percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_bands_find_nearly_all_pairs(percent):
    bands, size = banding(percent)
    assert (1 - (percent / 100) ** size) ** bands < 5e-5


@pytest.mark.parametrize("coordinates", [None, FINE_COORDINATES])
@pytest.mark.parametrize("percent", [80, 85])
def test_short_sketches_reject_hardly_any_pair(percent, coordinates):
    """A pair at exactly ``percent`` fails the short test less often than one in 100,000 times."""
    bands, size = banding(percent)
    n, unlike = coordinates or bands * size, (1 - percent / 100) * 15 / 16

    def chance(k):
        return exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(unlike) + (n - k) * log(1 - unlike))

    assert sum(map(chance, range(most_unlike(percent, coordinates) + 1, n + 1))) < 1e-5


def test_texts_just_below_the_limit_are_not_compared_with_a_whole_group(spark, monkeypatch):
    """Made-up copies of one text: most have few edits; some have so many that they are about 70 % alike."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]

    def copy(edits):
        text = list(base)
        for place in range(5, 400, 390 // edits)[:edits]:
            text[place + rng.randrange(3)] = f"x{rng.randrange(10**9)}"
        return " ".join(text)

    rows = [(i, copy(3 if i % 5 else 9)) for i in range(200)]
    compared, confirmed = [], near_dedup._confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()}
    assert got == by_hand(rows, 85)
    assert sum(compared) < 10 * len(rows)


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (5, text), (5, text + " more"), (9, text), (5, "something else entirely")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (5, 5), (5, 5), (5, 5), (9, 5)]
    assert sum(r.kept for r in got if r.doc_id) == 2


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(0)
    for common, own in ((1, 0), (3, 1), (400, 50), (50, 400)):
        shared, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (common, own, own))
        keys = np.concatenate([shared, a, shared, b])
        values = sketch(keys, np.repeat([0, 1], common + own), 2, size=1024)
        assert (values != 2**64 - 1).all()
        likeness = common / (common + 2 * own)
        assert abs((values[0] == values[1]).mean() - likeness) < 0.08


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), checkpointed).collect()
    assert {(r.node, r.component) for r in got} == {(i, 0) for i in range(60)} | {(100, 100), (101, 100)}
