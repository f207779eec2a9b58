from collections import defaultdict

import pytest

from claimwise.llm.mixing import mix, repeated_as_mixed
from claimwise.llm.packing import best_fit, pack


def targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: one large source, small ones, a missing source, blank texts and a repeated row."""
    rows = [(i, " ".join(["w"] * (i * 37 % 50)), None if i % 11 == 0 else f"s{min(i % 7, 3)}", i) for i in range(600)]
    rows += [(601, None, "s1", 0), (602, "", None, 0), (5, rows[5][1], rows[5][2], 5), (None, "a b c", "tiny", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_sources_meet_their_targets(docs):
    source = {(r.doc_id, r.text): r.source for r in docs.collect()}
    got = [r.asDict() for r in mix(docs).collect()]
    assert len(got) == 604
    by_id = {i: s for (i, _), s in source.items()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        name = by_id[r["doc_id"]]
        sizes[name] += r["size"]
        taken[name] += r["taken"]
        target[name] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert target == pytest.approx(targets_by_hand(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.51 for s in sizes)
    assert sorted(map(str, got)) == sorted(str(r.asDict()) for r in mix(docs).collect())


def test_epochs_come_before_selection(docs):
    for r in mix(docs).collect():
        if r.size:
            epochs = int(round(r.target) // r.source_size)
            assert epochs * r.size <= r.taken <= (epochs + 1) * r.size


def test_mixed_corpus_keeps_the_columns(docs):
    got = repeated_as_mixed(docs)
    assert got.columns == docs.columns
    words = sum(len((r.text or "").split()) for r in got.collect())
    total = sum(len((r.text or "").split()) for r in docs.collect())
    assert abs(words - total) < 200


def test_packing(docs):
    got = pack(docs, capacity=40).collect()
    size = defaultdict(int)
    for r in docs.collect():
        size[r.doc_id] += len((r.text or "").split())
    source = {r.doc_id: r.source for r in docs.collect()}
    packed, bins = defaultdict(int), defaultdict(list)
    for r in got:
        packed[r.doc_id] += r.n_words
        bins[r.sequence_id].append(r)
    assert packed == {i: n for i, n in size.items() if n}
    for rows in bins.values():
        assert sum(r.n_words for r in rows) <= 40
        known = [source[r.doc_id] for r in rows if source[r.doc_id]]
        assert len(known) == len(set(known))


def test_best_fit_takes_the_tightest_compatible_bin():
    assert best_fit([8, 7, 3, 2], [0, 0, 0, 0], [0] * 4, 10) == [0, 1, 1, 0]
    assert best_fit([8, 7, 3, 2], [1, 0, 0, 1], [0] * 4, 10) == [0, 1, 1, 2]
    assert best_fit([6, 6, 4, 4], [0] * 4, [1, 2, 1, 1], 10) == [0, 1, 1, 2]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(empty).count() == 0
    assert pack(empty).count() == 0
