import re

import pytest

from claimwise.llm.substring_dedup import level_lengths, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, window):
    first = {}
    texts = [(i, WORD.findall(text or "")) for i, text in rows]
    for i, words in texts:
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if i is not None:
                first[run] = min(first.get(run, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages of many lengths, copies, blank and missing texts, repeated ids."""
    words = [f"w{i % 97}é{i % 31}" for i in range(400)]
    passage = " ".join(words[:40])
    return [
        (1, passage),
        (2, "start " + " ".join(words[5:30]) + "\tend\n" + " ".join(words[100:112])),
        (3, " ".join(words[100:112]) + " " + " ".join(words[100:113])),
        (4, passage),
        (4, "other row of four " + passage + " " + passage),
        (5, None),
        (6, ""),
        (7, " \n\t "),
        (8, " ".join(["a"] * 60)),
        (9, "b " + " ".join(["a"] * 14)),
        (10, " ".join(words * 3)),
        (11, "x " + " ".join(words[200:390]) + " joined"),
        (None, passage),
    ]


@pytest.mark.parametrize("window", [3, 13, 30])
def test_equals_brute_force(spark, rows, window):
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, key string, seeds int")
    got = [tuple(r) for r in remove_repeats(docs, window).collect()]
    assert sorted(got, key=str) == by_hand(rows, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_levels_double():
    assert level_lengths(13) == [7, 13]
    assert level_lengths(100) == [7, 13, 25, 50, 100]
    assert level_lengths(3) == [3]
