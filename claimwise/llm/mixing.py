"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix by its weight, at most ``most_epochs`` times
its own size. A source first contributes complete epochs of all its documents;
the rest of its target is filled in the order of exponential keys divided by
document quality (Efraimidis and Spirakis), so better documents come first more
often. Keys derive from the documents, and reruns agree.

The running total of sizes in key order is taken in two steps: totals of fixed
slices of the key range, then the order inside each slice. No task sorts more
than one slice of one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.session import checkpointed, read_table

SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def word_count(text: str | Column = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality() -> Column:
    """Weight between 0.1 and 1 that falls with the share of symbols in the text."""
    length = F.length("text")
    symbols = length - F.length(F.translate("text", SYMBOLS, ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(length, F.lit(1))), F.lit(1.0))


def source_targets(sources: DataFrame, most_epochs: int = 3) -> DataFrame:
    """Share out the total size of all sources by weight: adds ``target``.

    ``sources`` has one row per source with source_size and weight. No target is
    above ``most_epochs`` times the source's size; the excess is shared among the
    others by weight until none is above.
    """
    cap = F.col("source_size") * most_epochs
    fullest = Window.orderBy(cap / F.col("weight"), "weight", "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    after = fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    capped = sources.withColumn("capped", cap <= level * F.col("weight")).withColumn("total", total)
    spare = F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), cap)).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), cap).otherwise(spare * F.col("weight") / open_weight)
    return capped.withColumn("target", target.cast("double")).drop("capped", "total")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document.

    Sources in code-point order, null last, have the given weights in turn.
    Returns doc_id, text_key (xxhash64 of the text), size (words), source_size,
    target (both of the source) and taken: whole epochs, plus the size again if
    the document is drawn; the last one drawn gives only the words still missing,
    so each source meets its target to the word. Null and blank texts have size 0
    and give nothing. Rows equal in id and text share a key and are drawn next to
    each other. Other columns of the input are not used.
    """
    drawn = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit(2**52 - 1)) + 0.5) / 2.0**52
    sized = checkpointed(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_key"),
            word_count().alias("size"),
            (-F.log(drawn) / text_quality()).alias("key"),
        )
    ).withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(sources, most_epochs).select(F.col("source").alias("name"), "source_size", "target")
    slices = slices.join(targets, F.expr("source <=> name")).select(
        F.struct("source", "slice").alias("place"), "slice_start", "source_size", "target"
    )
    rows = sized.withColumn("place", F.struct("source", "slice")).drop("source", "slice").join(slices, "place")
    inside = Window.partitionBy("place").orderBy("key", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("slice_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    epochs = F.floor(budget / size)
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * size - start))
    taken = (epochs * F.col("size") + part).cast("long")
    return rows.withColumn("taken", taken).select("doc_id", "text_key", "size", "source_size", "target", "taken")


def repeated_as_mixed(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it, with all its columns.

    A document of which only some words were still missing comes in whole if
    these are at least half of it.
    """
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    plan = mix(docs).select(F.struct("doc_id", "text_key").alias("place"), times.alias("times"))
    plan = plan.groupBy("place").agg(F.max("times").alias("times")).where("times > 0")
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("place"))
    copies = F.explode(F.sequence(F.lit(1), F.col("times")))
    return rows.join(plan, "place").select("row", copies).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes of every document."""
    return mix(read_table(spark, data_dir, "documents")).drop("text_key")
