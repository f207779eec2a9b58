"""Bounded-memory aggregates over all clean claims: quantiles, distinct members, frequent codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.parse import with_scalar

CLAIM_QUANTILES = [0.5, 0.9, 0.95, 0.99]


def approx_claim_quantiles(
    claims: DataFrame, qs: list[float] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of paid and billed amount per service category.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, merged
    map-side, so memory per group is bounded by ``accuracy``; the rank error is
    at most n / accuracy.
    """
    qs = qs or CLAIM_QUANTILES
    long = claims.select(
        "service_category",
        F.explode(
            F.array(
                F.struct(F.lit("paid_amount").alias("measure"), F.col("paid_amount").cast("double").alias("v")),
                F.struct(F.lit("billed_amount").alias("measure"), F.col("billed_amount").cast("double").alias("v")),
            )
        ).alias("_m"),
    ).select("service_category", "_m.measure", "_m.v")
    agg = long.groupBy("service_category", "measure").agg(
        F.percentile_approx("v", F.array(*[F.lit(float(q)) for q in qs]), accuracy).alias("_vals"),
        F.count(F.lit(1)).alias("claims"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = agg.select(
        "service_category", "measure", "claims", F.explode(F.arrays_zip(qarr.alias("q"), F.col("_vals").alias("value"))).alias("_z")
    )
    return zipped.select(
        "service_category",
        "measure",
        F.col("_z.q").alias("q"),
        F.col("_z.value").cast("double").alias("value"),
        "claims",
    )


def approx_monthly_members(claims: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct members per month and category from mergeable HLL sketches.

    The sketch stays an exact coupon list or set until it holds thousands of
    entries, so small counts come out exact; above that the relative standard
    error at ``lg_config_k`` 14 is about 0.8 %. A sketch fed row by row is read
    with another estimator than a merged one, so members are sketched in fixed
    hash buckets and always merged: the result doesn't depend on partitioning.
    """
    bucket = F.pmod(F.xxhash64("member_id"), F.lit(16)).alias("_bucket")
    sketched = claims.groupBy("service_month", "service_category", bucket).agg(
        F.count(F.lit(1)).alias("claims"),
        F.hll_sketch_agg("member_id", lg_config_k).alias("_sketch"),
    )
    agg = sketched.groupBy("service_month", "service_category").agg(
        F.sum("claims").alias("claims"), F.hll_union_agg("_sketch").alias("_sketch")
    )
    return agg.select(
        "service_month",
        "service_category",
        "claims",
        F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_members"),
    )


def approx_top_procedures(claims: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent procedure codes with their counts and share.

    Procedure codes are a bounded vocabulary, so the per-code count is a small
    hash aggregate combined map-side; its counts are exact, well inside the
    stated error; a code above 1 % of claims is among the top 50 unless more
    than 50 codes pass that share.
    """
    coded = claims.where(F.col("procedure_code").isNotNull())
    counts = coded.groupBy("procedure_code").agg(F.count(F.lit(1)).alias("approx_claims"))
    top = counts.orderBy(F.col("approx_claims").desc(), F.col("procedure_code").asc()).limit(k)
    # ``top`` holds at most k rows, so numbering them in one window is bounded work.
    order = Window.orderBy(F.col("approx_claims").desc(), F.col("procedure_code").asc())
    ranked = with_scalar(top.withColumn("rank", F.row_number().over(order)), "_n", coded.agg(F.count(F.lit(1))))
    n = F.col("_n")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "procedure_code",
        "approx_claims",
        (F.col("approx_claims") / n).alias("share"),
    )
