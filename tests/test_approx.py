"""Approximate aggregates stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from claimwise.plans import claims_inputs, claims_tables


def test_approximate_aggregates_within_bounds(spark, small_dir):
    clean = claims_inputs.cleaned_claims(spark, small_dir)
    approx = claims_tables.approx_monthly_members(spark, small_dir).toPandas()
    exact = clean.groupBy("service_month", "service_category").agg(F.countDistinct("member_id").alias("exact")).toPandas()
    merged = approx.merge(exact, on=["service_month", "service_category"], how="outer")
    small = merged[merged.exact < 100]
    assert (small.approx_members == small.exact).all()
    assert (abs(merged.approx_members - merged.exact) <= 0.05 * merged.exact).all()

    quantiles = claims_tables.approx_claim_quantiles(spark, small_dir).toPandas()
    values = clean.select(
        "service_category",
        F.col("paid_amount").cast("double").alias("paid_amount"),
        F.col("billed_amount").cast("double").alias("billed_amount"),
    ).toPandas()
    for _, r in quantiles.iterrows():
        group = values[values.service_category.isna()] if r.service_category is None else values[values.service_category == r.service_category]
        ordered = sorted(group[r.measure])
        target = math.ceil(r.q * len(ordered))
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.value]
        assert r.claims == len(ordered)
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(ordered)

    top = claims_tables.approx_top_procedures(spark, small_dir).toPandas()
    counts = clean.where("procedure_code is not null").groupBy("procedure_code").count().toPandas()
    n = counts["count"].sum()
    exact_counts = dict(zip(counts.procedure_code, counts["count"]))
    assert all(abs(r.approx_claims - exact_counts[r.procedure_code]) <= 0.001 * n for r in top.itertuples())
    assert list(top["rank"]) == list(range(1, len(top) + 1)) and len(top) <= 50


def test_member_estimates_do_not_depend_on_partitioning(spark):
    from claimwise.operators.approx import approx_monthly_members

    claims = spark.range(200_000).selectExpr("'2024-01' service_month", "'Lab' service_category", "concat('M', id) member_id")
    found = {approx_monthly_members(claims.repartition(n)).first().approx_members for n in (1, 2, 8, 40)}
    assert len(found) == 1 and abs(found.pop() - 200_000) < 6000
