"""Vector codes against brute force, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from claimwise.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(vectors: dict[int, list[float]], labels: dict[int, int | None]):
    """Code, error and label error of each vector, and the digest, by the plain definition."""
    ids = sorted(vectors)
    whole = np.array([[int(np.floor(1024 * float(np.float32(x)))) for x in vectors[i]] for i in ids], object)
    width = whole.shape[1] // 4
    codes, errors, books = [""] * len(ids), [0] * len(ids), []
    for part in range(4):
        parts = whole[:, part * width : (part + 1) * width]
        book = [list(p) for p in parts[:256]]

        def nearest(p):
            return min((sum((a - b) ** 2 for a, b in zip(p, e, strict=True)), i) for i, e in enumerate(book))

        for _ in range(4):
            chosen = [nearest(p)[1] for p in parts]
            for entry in set(chosen):
                mine = [p for p, c in zip(parts, chosen, strict=True) if c == entry]
                book[entry] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
        for row, p in enumerate(parts):
            distance, entry = nearest(p)
            codes[row] += f"{entry:02x}"
            errors[row] += distance
        books += [str(x) for entry in book for x in entry]
    digest = hashlib.sha256(",".join(books).encode()).hexdigest()
    by_label: dict = {}
    for i, e in zip(ids, errors, strict=True):
        by_label[labels[i]] = by_label.get(labels[i], 0) + e
    return {i: (c, e, by_label[labels[i]], digest) for i, c, e in zip(ids, codes, errors, strict=True)}


@pytest.mark.parametrize("count", [5, 400])
def test_codes_match_brute_force(spark, count):
    random = np.random.default_rng(count)
    centres = random.normal(0, 0.3, (40, 8))
    vectors = {i * 3: (centres[i % 40] + random.normal(0, 0.02, 8)).astype(np.float32).tolist() for i in range(count)}
    vectors[3] = vectors[0]  # repeated vectors tie
    labels = {i: None if i % 5 == 0 else i % 3 for i in vectors}
    rows = [(i, v, labels[i], "other") for i, v in vectors.items()]
    nan, infinite = float("nan"), float("inf")
    rows += [(-1, None, 1, ""), (-2, [None] + [0.1] * 7, 1, ""), (-3, [nan] + [0.1] * 7, 1, ""), (-4, [-infinite] * 8, 1, "")]
    random.shuffle(rows)
    found = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == brute_force(vectors, labels)
    assert len(found) == count


def test_tree_finds_the_lowest_of_the_nearest_entries():
    random = np.random.default_rng(7)
    for spread in (2, 20, 2000):
        entries = random.integers(-spread, spread, (256, 3)).astype(np.float64)
        parts = random.integers(-2 * spread, 2 * spread, (5000, 3)).astype(np.float64)
        number, distance = vector_codes.nearest_entries(vector_codes.build(entries), entries, parts)
        expected = vector_codes.squared_distances(parts, entries)
        assert (number == expected.argmin(axis=1)).all() and (distance == expected.min(axis=1)).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5] * 8, 1, ""), (2, [0.5] * 4, 1, ""), (3, [], 1, ""), (4, [3e38] * 8, 1, ""), (5, [0.5] * 8, 1, "")]
    found = {r.vec_id: r.code for r in vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "00000000", 2: None, 3: None, 4: None, 5: "00000000"}
    empty = vector_codes.vector_codes(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and empty.collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [0.5] * 7, 1, "")], SCHEMA))
