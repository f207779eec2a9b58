import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwise.llm import text_quality, toxicity


@pytest.fixture(scope="module")
def sample(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    return read("documents"), read("labels")


def held_out_accuracy(scored, labels, label, least):
    rows = scored.join(labels, "doc_id").where("held_out").select("score", label).collect()
    return min(
        sum((r.score >= least) == bool(value) for r in rows if r[label] == value) / sum(r[label] == value for r in rows)
        for value in (0, 1)
    )


def test_toxicity_on_held_out_texts(sample):
    docs, labels = sample
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels, ~held_out)).select("row.doc_id", "score")
    assert held_out_accuracy(scored.withColumn("held_out", held_out), labels, "toxic", 0.5) > 0.85


def test_quality_on_held_out_texts(sample):
    docs, labels = sample
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = text_quality.score(docs, text_quality.fit(docs, labels, ~held_out))
    assert held_out_accuracy(scored.withColumn("held_out", held_out), labels, "quality", 0.7) > 0.9


def test_long_text_is_scored_to_its_end():
    """The same made-up insult counts wherever it stands."""
    calm = [f"calm words number {i} about the weather".encode() for i in range(60)]
    rude = [f"calm words number {i} you idiot about the weather".encode() for i in range(60)]
    labels = np.repeat([0.0, 1.0], 60)
    models = toxicity.train(calm + rude, labels), text_quality.train(calm + rude, labels)
    filler = b"words about the weather " * 3000
    for model, text in ((m, t) for m in models for t in (b"you idiot " + filler, filler + b"you idiot about")):
        scores = [float(model.scores(np.frombuffer(x, np.uint8), np.array([0, len(x)]))[0]) for x in (filler, text)]
        assert scores[1] > scores[0] + 0.03


def test_a_score_depends_on_its_own_text_only(spark, sample):
    docs, labels = sample
    docs = docs.limit(600).cache()
    model = text_quality.fit(docs, labels)
    scores = [{r.doc_id: r.score for r in text_quality.score(docs.repartition(n), model).collect()} for n in (1, 7, 40)]
    assert scores[0] == scores[1] == scores[2]
    for row in docs.limit(50).collect():
        text = np.frombuffer((row.text or "").encode(), np.uint8)
        assert model.scores(text, np.array([0, len(text)]))[0] == scores[0][row.doc_id]


def test_odd_rows(spark):
    """Made-up rows: missing, blank and repeated texts and labels."""
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (None, "x", "b"), (2, "good text", "c"), (3, "ü" * 9000, "d")], schema)
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 1, 1), (None, 1, 1), (3, None, None), (9, 1, 0)], "doc_id long, quality int, toxic int")
    for labelled in (labels, labels.limit(0)):
        assert text_quality.score(docs, text_quality.fit(docs, labelled)).where("score between 0 and 1").count() == 5
        assert toxicity.score(docs, toxicity.fit(docs, labelled)).where("score between 0 and 1").count() == 5
    assert toxicity.clean_documents(docs, labels.limit(0), most=1.1).columns == docs.columns
    assert sorted(map(str, toxicity.clean_documents(docs, labels, most=1.1).collect())) == sorted(map(str, docs.collect()))
    assert text_quality.score(docs.limit(0), text_quality.fit(docs.limit(0), labels)).count() == 0
