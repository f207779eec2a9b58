"""Personal data against the plain patterns, and what the random field adds. All names and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from claimwise.llm import personal_data
from claimwise.llm.personal_data import KINDS, added_spans, pattern_spans
from claimwise.session import read_table

SCHEMA = "doc_id long, text string, spans string"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are written down, without care for time."""
    found = []
    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: max(map(int, t.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 12 <= len(d) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 9 <= len(d) <= 15),
    ]
    for kind, (pattern, good) in enumerate(patterns):
        for match in re.finditer(pattern, text):
            if good(match.group(), re.sub(r"[^0-9]", "", match.group())):
                found.append((*match.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_match_their_definition():
    choice = random.Random(5)
    pieces = ["a@b.c", "@", ".", "+", "1", "23", "255", "256", "4111 1111 1111 1111", "4111-1111", " ", "-", "(", ")", "x", "é", "_", "%", "+49 170", "\n", "10.0.0.1"]
    found = 0
    for _ in range(20000):
        text = "".join(choice.choices(pieces, k=choice.randint(0, 14)))
        assert pattern_spans(text) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 5000


CARD, OTHER_CARD, NO_CARD = "4539578763621486", "6011000990139424", "4539578763621487"


@pytest.fixture(scope="module")
def corpus():
    """Texts with personal data between ordinary words and numbers."""
    choice = random.Random(11)

    def digits(count):
        return "".join(choice.choices("0123456789", k=count))

    def item():
        card = digits(15)
        card += next(c for c in "0123456789" if personal_data.luhn(card + c))
        phone = f"+1 ({digits(3)}) 555-{digits(4)}"
        plain = [digits(16), f"{digits(1)}.{digits(1)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}", digits(4), "page 7."]
        return choice.choice([card, phone, f"ann.{digits(2)}@mail.example.com", f"10.{choice.randint(0, 255)}.0.{choice.randint(0, 255)}", *plain])

    return [" word ".join(item() for _ in range(6)) for _ in range(400)]


def found_in(text, field):
    return [(KINDS[kind], text[start:end]) for start, end, kind in added_spans([text], [pattern_spans(text)], field)[0]]


def test_the_field_adds_what_patterns_miss(spark, corpus):
    field = personal_data.fit(spark.createDataFrame([(i, t, "") for i, t in enumerate(corpus)], SCHEMA).repartition(3))
    # Side by side, two card numbers look like one that is too long.
    assert found_in(f"pay {CARD} {OTHER_CARD} now", field) == [("card", CARD), ("card", OTHER_CARD)]
    assert found_in(f"pay {CARD} {NO_CARD} now", field) == [("card", CARD)]
    assert found_in(f"ring +1 (212) 555-0147 {CARD}", field)[0] == ("phone", "+1 (212) 555-0147")
    # A number written without its country code is one if the document has it in full elsewhere.
    again = "ring +1 (212) 555-0147 " + "and so on " * 500 + "or 212/555.0147 again"
    assert found_in(again, field) == [("phone", "212/555.0147")]
    assert found_in(again.replace("+1 (212)", "nobody"), field) == []
    assert found_in("on 2024-05-17 version 3.2 of page 1234, number 9807915762804490, @home", field) == []
    clean = [text for text in corpus if not pattern_spans(text)]
    assert clean and not any(found_in(text, field) for text in clean)


def test_every_row_has_its_spans_whatever_its_neighbours(spark, corpus):
    texts = [None, "", "none", *corpus[:60], corpus[0], f"{CARD} {OTHER_CARD}", "é" * 1000 + " a@b.example"]
    rows = [(i if i != 2 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    results = [sorted(map(repr, personal_data.personal_data(docs.repartition(n)).collect())) for n in (1, 7)]
    assert results[0] == results[1] and len(results[0]) == len(texts)
    found = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert found[0] == found[1] == found[None] == [] and tuple(found[len(texts) - 1][0]) == ("email", 1001, 1012, True)
    for i, text in enumerate(texts[3:], 3):
        assert [(s.start, s.end, KINDS.index(s.kind)) for s in found[i] if s.by_pattern] == plain_spans(text)
    assert personal_data.personal_data(docs.limit(0)).collect() == []


def test_document_digests(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").collect()}
    found = personal_data.document_personal_data(spark, small_dir).collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts)
    for r in found:
        spans = plain_spans(texts[r.doc_id])
        joined = [f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == kind for s in spans) for kind in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(r.spans.split(",")) | {""}
    assert sum(r.n_email + r.n_phone for r in found) > 0


def test_long_texts_without_breaks_take_linear_time(spark, corpus):
    field = personal_data.fit(spark.createDataFrame([(1, corpus[0], "")], SCHEMA))
    for unit in ("a", "1", "a.", "1.", "+1", "1 ", "@", "a@", "(", "+"):
        text = unit * (400_000 // len(unit))
        began = time.monotonic()
        added_spans([text], [pattern_spans(text)], field)
        assert time.monotonic() - began < 20
