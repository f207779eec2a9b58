from hashlib import sha256

from claimwise.llm.exact_dedup import _merge, _own, directory, exact_duplicates, without_copies

#: Made-up texts with copies, near copies, null and blank texts, a missing id and a repeated row.
ROWS = [(1, "a b"), (5, "a b"), (3, "a b "), (4, None), (9, ""), (2, "A b"), (None, "a b"), (None, "alone"), (7, "twice"), (7, "twice")]


def test_groups(spark):
    got = exact_duplicates(spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, key int")).collect()
    expected = []
    for doc_id, text in ROWS:
        ids = [i for i, t in ROWS if (t or "") == (text or "")]
        keep = max((i for i in ids if i is not None), default=None)
        expected.append((doc_id, keep, len(ids), doc_id == keep, sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_one_row_for_each_text(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, kept string")
    got = without_copies(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == sorted(
        [(5, "a b"), (3, "a b "), (9, ""), (2, "A b"), (0, "alone"), (7, "twice")]
    )


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_only_overfull_buckets():
    assert directory({}, 4, 10) == [0]
    assert directory({0: 6, 1: 6, 8: 3, 12: 3}, 4, 10) == [0, 1, 2, 4, 8]
    assert directory({5: 100}, 3, 10) == [0, 4, 5, 6]


def test_colliding_keys_are_chained():
    import pyarrow as pa

    rows = {"key": [1, 1, 1, 2], "text": ["x", "y", "x", "x"], "keep_id": [3, 4, 8, None], "group_size": [1, 2, 1, 1], "ties": [1] * 4}
    got = [r for b in _own(iter([pa.RecordBatch.from_pydict(rows)])) for r in b.to_pylist()]
    assert [(r["key"], r["keep_id"], r["group_size"]) for r in got] == [(1, 8, 2), (1, 4, 2), (2, None, 1)]
    assert _merge([5, 2, 1], 5, 1, 1) == [5, 3, 2]
