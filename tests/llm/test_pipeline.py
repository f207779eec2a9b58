import corpus_pipeline
from claimwise.session import checkpointed


def test_stages_on_a_sample(spark, data_root):
    """All stages keep the columns of the documents, and each removes or repeats what it should."""
    folder = data_root + "/sf0.01"
    docs = spark.read.parquet(folder + "/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, checkpointed(stage(spark, docs, folder))
        sizes.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name in ("toxicity", "exact_dedup", "near_dedup"):
            assert docs.exceptAll(before).isEmpty()
            assert 0.8 * sizes[-2] < sizes[-1] < sizes[-2]
        if name == "exact_dedup":
            assert docs.select("text").distinct().count() == sizes[-1] == before.select("text").distinct().count()
    assert docs.select("doc_id").distinct().count() == before.where("text rlike '[^ \\t-\\r]'").select("doc_id").distinct().count()


def test_near_copies_at_80_percent_go(spark, small_dir):
    """Made-up texts of 104 words: the second shares 90 of 110 shingles with the first (82 %), the third 85 of 115 (74 %)."""
    words = [f"w{i}" for i in range(104)]
    texts = [words, words[:94] + [f"x{i}" for i in range(10)], [f"y{i}" for i in range(15)] + words[15:]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    stage = dict(corpus_pipeline.STAGES)["near_dedup"]
    assert sorted(r.doc_id for r in stage(spark, docs, small_dir).collect()) == [0, 2]


def test_stages_on_odd_rows(spark, small_dir):
    """Made-up rows with missing values in every column, and an empty table."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "a b", None, None, None), (None, None, "en", "s", 0), (None, "a b", "en", None, 3), (2, "", None, "s", 0), (2, "", None, "s", 0)]
    for made in (rows, []):
        docs = spark.createDataFrame(made, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = checkpointed(stage(spark, docs, small_dir))
        assert docs.isEmpty() == (not made)
