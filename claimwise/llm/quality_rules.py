"""Quality rules: basic counts of a text, and how far it strays from its language.

Every text is described by two histograms: its characters by class and its words
by a list of very common ones. The reference of a language is the median share of
each bin over all its documents that pass the basic rules. A text is kept if the
Jensen-Shannon distance to the reference is small for both histograms; each is
only judged from a minimum length on, as short texts stray by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import words
from claimwise.session import checkpointed, read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_WORDS_FOR_WORDS = 100
MOST_CHARACTER_DISTANCE = 0.2
MOST_WORD_DISTANCE = 0.4

#: Very common words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was on are as with be by this from or at an not"
    " de la le et les des en un une du que qui est pour dans il par sur au plus pas se"
    " der die und den von zu das mit sich dem nicht ein eine auch es auf für als ist im"
    " el los las y una con su para del al lo como más"
).split()

#: Character classes by byte: white space, a-z, A-Z, digits, sentence marks, exclamation and question marks,
#: symbols, other ASCII, the first byte of other characters; continuation bytes belong to no character of their own.
SPACE, LOWER, UPPER, DIGIT, MARK, EXCLAIM, SYMBOL, OTHER, WIDE, CONTINUED = range(10)
CLASS = np.full(256, OTHER, np.int64)
for _class, _characters in {
    LOWER: range(ord("a"), ord("z") + 1),
    UPPER: range(ord("A"), ord("Z") + 1),
    DIGIT: range(ord("0"), ord("9") + 1),
    MARK: b".,;:'\"()-",
    EXCLAIM: b"!?",
    SYMBOL: b"#*$%&|<>",
    SPACE: b" \t\n\v\f\r",
    WIDE: range(0xC0, 0x100),
    CONTINUED: range(0x80, 0xC0),
}.items():
    CLASS[list(_characters)] = _class

MEASURED = (
    "doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, characters array<double>, common array<double>"
)


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of words of each text that lie in three-word windows found twice or more in it."""
    keys, text, word = words.windows(hashes, first, 3)
    own = words.mix(keys + text.astype(np.uint64))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own) + 1, bool)
    twice[1:-1] = same
    twice[:-2] |= same
    covered = np.zeros(len(hashes), bool)
    at = word[order[twice[:-1]]]
    for i in range(3):
        covered[at + i] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[first[1:]] - total[first[:-1]]


def repeated_lines(text: bytes) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _measured(common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(common)
        for batch in batches:
            for row, data, offsets in words.blocks(batch.column("text")):
                texts = len(offsets) - 1
                owner = np.repeat(np.arange(texts) * 10, np.diff(offsets))
                characters = np.bincount(owner + CLASS[data], minlength=texts * 10).reshape(texts, 10)[:, :CONTINUED]
                hashes, first = words.hash_words(data, offsets, fold_case=True)
                exact = words.hash_words(data, offsets)[0]
                place = np.minimum(np.searchsorted(common, hashes, sorter=order), len(common) - 1)
                known = np.where(common[order[place]] == hashes, order[place], len(common))
                width = len(common) + 1
                owner = np.repeat(np.arange(texts) * width, np.diff(first))
                found = np.bincount(owner + known, minlength=texts * width).reshape(texts, width)
                raw = data.tobytes()
                columns = [
                    np.diff(first),
                    characters.sum(axis=1) - characters[:, SPACE],
                    characters[:, SYMBOL],
                    [repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                    repeated_words(exact, first),
                ]
                shares = [x / np.maximum(x.sum(axis=1, keepdims=True), 1) for x in (characters[:, LOWER:], found)]
                lists = [pa.ListArray.from_arrays(np.arange(texts + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel())) for x in shares]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, texts) for c in ("doc_id", "language")] + [pa.array(x, pa.int64()) for x in columns] + lists,
                    names=[x.split()[0] for x in MEASURED.split(", ")],
                )

    return run


def distance(a: str, b: str) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms of shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(a, b, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2))


def _shares(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda total, x: total + x)
    return F.transform(values, lambda x: x / total)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every document.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines, n_repeat_words, character_distance, word_distance, base_failed
    (too short, or mostly repeated) and kept. Documents without a language are one
    language of their own; in a language without any document that passes the basic
    rules the distances are null and don't count. Null and blank texts have no words
    and fail. Other columns of the input are not used.
    """
    common = words.hash_words(*words.text_bytes(pa.array(COMMON_WORDS)))[0]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("language"), "text")
    measured = checkpointed(rows.mapInArrow(_measured(common), MEASURED))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    good = measured.where("not base_failed")
    names = ("characters", "common")
    bins = good.select("language", F.explode(F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*names))).alias("name", "shares"))
    bins = bins.select("language", "name", F.posexplode("shares").alias("bin", "share"))
    usual = bins.groupBy("language", "name", "bin").agg(F.percentile_approx("share", 0.5, 1000).alias("share"))
    usual = usual.groupBy("language").pivot("name", list(names)).agg(F.sort_array(F.collect_list(F.struct("bin", "share"))))
    usual = usual.select("language", *(_shares(F.col(name)["share"]).alias(f"usual_{name}") for name in names))
    judged = measured.join(usual, "language", "left").select(
        *(x.split()[0] for x in MEASURED.split(", ") if "array" not in x and "language" not in x),
        distance("characters", "usual_characters").alias("character_distance"),
        distance("common", "usual_common").alias("word_distance"),
        "base_failed",
    )
    strays = F.col("character_distance") > MOST_CHARACTER_DISTANCE
    strays |= (F.col("n_words") >= LEAST_WORDS_FOR_WORDS) & (F.col("word_distance") > MOST_WORD_DISTANCE)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strays, F.lit(False)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic counts and the verdict of the quality rules for every document."""
    return apply_rules(read_table(spark, data_dir, "documents"))
