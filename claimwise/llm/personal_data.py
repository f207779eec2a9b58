"""Personal data in whole texts: patterns, and a skip-chain conditional random field for what patterns alone miss.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. They
miss a number that stands right beside another one, lacks its country code or is
written differently the second time. The random field labels every word that holds
a digit or '@' (all others are never personal data here). Its factors are

* the form of the word, with the length of each run of digits, and whether its
  check digit or address range is right;
* the labels of neighbouring words;
* skip links: words of one document with the same digits or letters, however far
  apart, should have the same label.

Each factor is learnt on its own, from how often the patterns give each label over
all documents. Messages then pass along all links of a document, words found by
patterns being certain, until a repeated number has the same label everywhere.
Words that come out as personal data are added if they also make sense as such.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.session import read_table

KINDS = ["email", "ip", "card", "phone"]
#: Labels of words; cards and phone numbers can go on over several words.
LABELS = ["none", "email", "ip", "card", "card+", "phone", "phone+"]
#: Forms of words that the model knows apart; rarer ones count as never seen.
MOST_FORMS = 5000
MESSAGE_ROUNDS = 12
#: So many pairs of similar words are taken to agree before any are seen, for each pair of labels of one kind.
AGREEING_PAIRS = 200

SPACE = " \t\n\v\f\r"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # a run of digits is tried from its start only
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
REST_OF_WORD = re.compile(r"[^ \t\n\v\f\r]*")
DIGITS = re.compile(r"[0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = "".join(DIGITS.findall(text))
    return 12 <= len(digits) <= 19 and luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind (number in ``KINDS``) of all well-formed items, by start, then kind."""
    found = [(start, end, 0) for start, end in _emails(text)]
    found += [(*m.span(), 1) for m in IP.finditer(text) if _is_ip(m.group())]
    found += [(*m.span(), 2) for m in CARD.finditer(text) if _is_card(m.group())]
    found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= sum(map(len, DIGITS.findall(m.group()))) <= 15]
    return sorted(found, key=lambda span: (span[0], span[2]))


@dataclass
class Words:
    """Words with a digit or '@' of several texts: place, form and label, and links to other words (-1: none)."""

    text: list[int]
    start: list[int]
    end: list[int]
    form: list[str]
    label: list[int]
    before: list[int]  # the word right before, if it is one of these
    same: list[int]  # the last earlier word with the same digits or letters


def _form(word: str) -> str:
    """The word with each run of digits replaced by its length, and whether its check is right."""
    if "@" in word:
        return "address"
    digits = "".join(DIGITS.findall(word))
    core = word.rstrip(".,;:!?\"'")
    if len(digits) > 19 or any(c.isalpha() for c in core):
        return "mixed"
    checked = "card" if len(digits) >= 12 and luhn(digits) else "ip" if core.count(".") == 3 and IP.fullmatch(core) and _is_ip(core) else ""
    return DIGITS.sub(lambda run: str(len(run.group())), core)[:24] + checked


def _identity(word: str) -> str | None:
    """What makes two words similar: the last seven digits, or the letters and digits of an address."""
    if "@" in word:
        return "".join(c for c in word.casefold() if c.isalnum())
    digits = "".join(DIGITS.findall(word))
    return digits[-7:] if len(digits) >= 5 else None


def words_of(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Words:
    """All words with a digit or '@', labelled by the spans that patterns found."""
    words = Words([], [], [], [], [], [], [])
    for number, (text, found) in enumerate(zip(texts, spans, strict=True)):
        seen: dict[str, int] = {}
        end, next_span = 0, 0
        sign = SIGN.search(text)
        while sign:
            start, last_end = sign.start(), end
            while start > last_end and text[start - 1] not in SPACE:
                start -= 1
            end = REST_OF_WORD.match(text, sign.start()).end()
            while next_span < len(found) and found[next_span][1] <= start:
                next_span += 1
            label = 0
            if next_span < len(found) and found[next_span][0] < end:
                first, _, kind = found[next_span]
                label = LABELS.index(KINDS[kind]) + (kind >= 2 and first < start)
            word, place = text[start:end], len(words.start)
            adjacent = last_end > 0 and not text[last_end:start].strip(SPACE)
            identity = _identity(word)
            values = (number, start, end, _form(word), label, place - 1 if adjacent else -1, seen.get(identity, -1) if identity else -1)
            for column, value in zip(vars(words).values(), values, strict=True):
                column.append(value)
            if identity:
                seen[identity] = place
            sign = SIGN.search(text, end)
    return words


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("text").to_pylist()]


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often forms, neighbours and similar words have each label or pair of labels."""
    for batch in batches:
        texts = _texts(batch)
        words = words_of(texts, [pattern_spans(text) for text in texts])
        counts = Counter(("form", form, label) for form, label in zip(words.form, words.label, strict=True))
        for factor, links in (("before", words.before), ("same", words.same)):
            counts.update((factor, str(words.label[other] if other >= 0 else 0), label) for other, label in zip(links, words.label, strict=True) if other >= 0 or factor == "before")
        rows = [(*key, n) for key, n in counts.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["factor", "value", "label", "n"])


@dataclass
class Field:
    """Log potentials: per form and label, and per pair of labels of neighbouring and of similar words."""

    forms: dict[str, np.ndarray]
    before: np.ndarray
    same: np.ndarray


def _pairs(counts: np.ndarray) -> np.ndarray:
    """How much more often two labels meet than by chance, as a logarithm."""
    counts = counts + 0.5
    return np.log(counts * counts.sum() / counts.sum(axis=1, keepdims=True) / counts.sum(axis=0))


def fit(docs: DataFrame) -> Field:
    """Learn the factors from all texts; the driver gets one row per known form or pair of labels."""
    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_label_counts, "factor string, value string, label long, n long")
    counts = counts.groupBy("factor", "value").pivot("label", list(range(len(LABELS)))).sum("n").na.fill(0)
    total = sum((F.col(str(i)) for i in range(1, len(LABELS))), F.col("0"))
    found = counts.orderBy(F.col("factor") == "form", total.desc(), "value").limit(MOST_FORMS).collect()
    forms, pairs = {}, {"before": np.zeros((len(LABELS),) * 2), "same": np.zeros((len(LABELS),) * 2)}
    for row in found:
        numbers = np.array(row[2:], np.float64)
        if row.factor == "form":
            forms[row.value] = numbers
        else:
            pairs[row.factor][int(row.value)] = numbers
    # A form that is seldom or never seen is more likely nothing.
    unseen = np.full(len(LABELS), 0.02)
    unseen[0] = 1
    forms = {form: np.log((numbers + unseen) / (numbers + unseen).sum()) for form, numbers in forms.items()}
    kinds = np.array([label.rstrip("+") for label in LABELS])
    agreeing = AGREEING_PAIRS * (kinds[:, None] == kinds)
    return Field(forms | {"": np.log(unseen / unseen.sum())}, _pairs(pairs["before"]), _pairs(pairs["same"] + agreeing))


def most_likely_labels(words: Words, field: Field) -> np.ndarray:
    """Label of every word after a fixed number of rounds of messages along all links (loopy belief propagation).

    All words are updated at once, and messages never leave a text, so a text's
    labels don't depend on the others.
    """
    size = len(words.start)
    own = np.stack([field.forms.get(form, field.forms[""]) for form in words.form]) if size else np.zeros((0, len(LABELS)))
    own[np.array(words.before, np.int64) < 0] += field.before[0]  # any other word before is nothing
    label = np.array(words.label, np.int64)
    certain = np.flatnonzero(label)
    own[certain] = -50
    own[certain, label[certain]] = 0
    links = []  # for each direction: sender of each word, potential by labels of sender and word
    for senders, potential in ((words.before, field.before), (words.same, field.same)):
        forward = np.array(senders, np.int64)
        backward = np.full(size, -1)
        receivers = np.flatnonzero(forward >= 0)
        backward[forward[receivers]] = receivers
        links += [(forward, potential), (backward, potential.T)]
    messages = np.zeros((len(links), size, len(LABELS)))
    for _ in range(MESSAGE_ROUNDS):
        belief = own + messages.sum(axis=0)
        after = np.zeros_like(messages)
        for i, (senders, potential) in enumerate(links):
            to = np.flatnonzero(senders >= 0)
            known = (belief - messages[i ^ 1])[senders[to]]  # without what the receiver itself has told
            sent = np.logaddexp.reduce(known[:, :, None] + potential, axis=1)
            after[i, to] = sent - sent.max(axis=1, keepdims=True)
        messages = after
    return (own + messages.sum(axis=0)).argmax(axis=1)


def _makes_sense(kind: int, text: str) -> bool:
    """Whether words that the random field takes for personal data can be such."""
    digits = sum(map(len, DIGITS.findall(text)))
    if kind == 0:
        return re.search(r"[^\W_]@[^\W_]", text) is not None
    if kind == 1:
        return IP.fullmatch(text) is not None and _is_ip(text)
    return _is_card(text) if kind == 2 else 7 <= digits <= 15


def added_spans(texts: list[str], spans: list[list[tuple[int, int, int]]], field: Field) -> list[list[tuple[int, int, int]]]:
    """Spans that only the random field finds, for each text; they never overlap those of ``spans``."""
    words = words_of(texts, spans)
    labels = most_likely_labels(words, field)
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    at, size = 0, len(labels)
    while at < size:
        first, label = at, LABELS[labels[at]]
        at += 1
        if words.label[first] or label == "none":
            continue
        kind = KINDS.index(label.rstrip("+"))
        while at < size and words.before[at] == at - 1 and LABELS[labels[at]] == KINDS[kind] + "+" and not words.label[at]:
            at += 1
        text, start, end = texts[words.text[first]], words.start[first], words.end[at - 1]
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        if _makes_sense(kind, text[start:end]):
            added[words.text[first]].append((start, end, kind))
    return added


def _found(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
        for batch in batches:
            texts = _texts(batch)
            certain = [pattern_spans(text) for text in texts]
            rows = []
            for known, more in zip(certain, added_spans(texts, certain, field), strict=True):
                both = sorted([(*s, True) for s in known] + [(*s, False) for s in more], key=lambda s: (s[0], s[2]))
                rows.append([{"kind": KINDS[kind], "start": start, "end": end, "by_pattern": known} for start, end, kind, known in both])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    return run


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, by_pattern) of the personal data in every text, one row per row of ``docs``.

    Places count code points, the end is excluded; spans are ordered by start, then
    kind. NULL and empty texts have none. Repeated rows and ids each keep their row.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_found(fit(docs)), "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _one_if(kind: str) -> Callable[[Column], Column]:
    return lambda span: F.when(span["kind"] == kind, 1)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many items of each kind patterns find, a digest of their places, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    found = found.withColumn("certain", F.filter("spans", lambda s: s["by_pattern"]))
    counts = [F.size(F.array_compact(F.transform("certain", _one_if(kind)))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("certain")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
