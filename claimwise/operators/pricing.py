"""Benchmark pricing: fee-schedule prices, service-weighted provider benchmarks and claim enrichment.

Price tables hold one row per procedure code at most, a bound set by the code
system rather than by claim volume. Joins to them are left unhinted: adaptive
execution measures the priced side at run time and broadcasts it when it is
under the broadcast threshold, falling back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.parse import MONEY, safe_div

LOCAL_FEE_SCHEDULE = "local_cms_file"
SIMULATED = "simulated"
PROVIDER_SERVICE_SOURCE = "CMS Medicare Physician & Other Practitioners public data"
ALL_SERVICES_CATEGORY = "CMS Provider Services"


def latest_year_prices(prices: DataFrame, per_code_year: bool = False) -> DataFrame:
    """Highest price per procedure code in the latest schedule year.

    By default the latest year is one year over the whole schedule; with
    ``per_code_year`` each code uses its own latest year instead.
    """
    if per_code_year:
        latest = prices.groupBy("procedure_code").agg(F.max("year").alias("_year"))
        scoped = prices.join(latest, "procedure_code").where(F.col("year") == F.col("_year"))
    else:
        # One row: the latest year of the whole schedule, joined on equality.
        latest = prices.agg(F.max("year").alias("year"))
        scoped = prices.join(F.broadcast(latest), "year", "inner")
    return scoped.groupBy("procedure_code").agg(F.max("benchmark_amount").alias("_fee_price"))


def apply_fee_schedule(claims: DataFrame, prices: DataFrame, per_code_year: bool = False) -> DataFrame:
    """Replace each claim's benchmark with its procedure's fee-schedule price and label the source."""
    priced = latest_year_prices(prices, per_code_year)
    joined = claims.join(priced, on="procedure_code", how="left")
    matched = F.col("_fee_price").isNotNull()
    cols = []
    for c in claims.columns:
        if c == "medicare_benchmark_amount":
            cols.append(
                F.when(matched, F.col("_fee_price").cast(MONEY)).otherwise(F.col(c)).alias(c)
            )
        else:
            cols.append(F.col(c))
    cols.append(F.when(matched, F.lit(LOCAL_FEE_SCHEDULE)).otherwise(F.lit(SIMULATED)).alias("benchmark_source"))
    return joined.select(*cols)


WEIGHTED_BENCHMARK_COLUMNS = [
    "benchmark_level",
    "procedure_code",
    "provider_state",
    "service_category",
    "service_description",
    "number_of_services",
    "avg_submitted_charge",
    "avg_medicare_allowed",
    "avg_medicare_payment",
    "medicare_payment_to_charge_ratio",
    "allowed_to_charge_ratio",
]


def weighted_benchmarks(provider_service: DataFrame) -> DataFrame:
    """Service-weighted average prices per procedure, per provider state and over everything.

    One scan with grouping sets. A NULL price adds nothing to the numerator but
    its services still count in the weight, so an all-NULL group averages 0.
    """
    w = F.col("number_of_services")

    def weighted(c: str):
        return F.sum(F.coalesce(F.col(c), F.lit(0.0)) * w)

    agg = provider_service.groupingSets(
        [["procedure_code"], ["provider_state"], []], "procedure_code", "provider_state"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.sum(w).alias("number_of_services"),
        weighted("submitted_charge_amount").alias("_charge"),
        weighted("medicare_allowed_amount").alias("_allowed"),
        weighted("medicare_payment_amount").alias("_payment"),
        F.mode("service_description", deterministic=True).alias("_modal_description"),
    )
    # grouping_id bits: procedure_code is the high bit, provider_state the low bit.
    level = (
        F.when(F.col("_gid") == 1, F.lit("procedure_code"))
        .when(F.col("_gid") == 2, F.lit("provider_state"))
        .otherwise(F.lit("service_category"))
    )
    avg_charge = safe_div(F.col("_charge"), F.col("number_of_services"))
    avg_allowed = safe_div(F.col("_allowed"), F.col("number_of_services"))
    avg_payment = safe_div(F.col("_payment"), F.col("number_of_services"))
    out = agg.select(
        level.alias("benchmark_level"),
        F.when(F.col("_gid") == 1, F.col("procedure_code")).alias("procedure_code"),
        F.when(F.col("_gid") == 2, F.col("provider_state")).alias("provider_state"),
        F.when(F.col("_gid") == 3, F.lit(ALL_SERVICES_CATEGORY)).alias("service_category"),
        F.when(F.col("_gid") == 1, F.col("_modal_description")).alias("service_description"),
        F.col("number_of_services").cast("double").alias("number_of_services"),
        avg_charge.alias("avg_submitted_charge"),
        avg_allowed.alias("avg_medicare_allowed"),
        avg_payment.alias("avg_medicare_payment"),
    )
    return out.select(
        *WEIGHTED_BENCHMARK_COLUMNS[:-2],
        safe_div(F.col("avg_medicare_payment"), F.col("avg_submitted_charge")).alias("medicare_payment_to_charge_ratio"),
        safe_div(F.col("avg_medicare_allowed"), F.col("avg_submitted_charge")).alias("allowed_to_charge_ratio"),
    )


def enrich_with_benchmarks(claims: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Attach procedure-level benchmark averages, compute variances and let a match reprice the claim."""
    proc = benchmarks.where(F.col("benchmark_level") == "procedure_code").select(
        "procedure_code",
        F.col("avg_submitted_charge").alias("cms_avg_submitted_charge"),
        F.col("avg_medicare_allowed").alias("cms_avg_medicare_allowed"),
        F.col("avg_medicare_payment").alias("cms_avg_medicare_payment"),
    )
    joined = claims.join(proc, on="procedure_code", how="left")
    matched = F.col("cms_avg_medicare_allowed").isNotNull()
    cols = []
    for c in claims.columns:
        if c == "medicare_benchmark_amount":
            cols.append(F.when(matched, F.col("cms_avg_medicare_allowed").cast(MONEY)).otherwise(F.col(c)).alias(c))
        elif c == "benchmark_source":
            cols.append(F.when(matched, F.lit(PROVIDER_SERVICE_SOURCE)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if "benchmark_source" not in claims.columns:
        cols.append(F.when(matched, F.lit(PROVIDER_SERVICE_SOURCE)).otherwise(F.lit(SIMULATED)).alias("benchmark_source"))
    return joined.select(
        *cols,
        "cms_avg_submitted_charge",
        "cms_avg_medicare_allowed",
        "cms_avg_medicare_payment",
        (F.col("allowed_amount").cast("double") - F.col("cms_avg_medicare_allowed")).alias("cms_allowed_variance"),
        (F.col("paid_amount").cast("double") - F.col("cms_avg_medicare_payment")).alias("cms_payment_variance"),
        F.when(matched, F.lit(PROVIDER_SERVICE_SOURCE)).otherwise(F.lit(SIMULATED)).alias("cms_benchmark_source"),
    )


def fee_schedule_impact(claims: DataFrame, prices: DataFrame) -> DataFrame:
    """What a year's paid claims would cost more or less at the next fee schedule, per procedure.

    A code's price in a year is the highest over all localities. Each year is
    compared with the next one that has prices. Codes without a price in either year
    keep their claim count; what needs the missing price is NULL.
    """
    yearly = prices.groupBy("year", "procedure_code").agg(F.max("benchmark_amount").alias("price"))
    years = prices.select(F.col("year").alias("service_year")).distinct()
    in_order = Window.orderBy("service_year")  # one row per schedule year
    years = years.withColumn("next_year", F.lead("service_year").over(in_order)).where("next_year IS NOT NULL")
    billed = claims.where("denial_flag = 0").groupBy(F.year("service_date").alias("service_year"), "procedure_code")
    billed = billed.agg(F.count("*").alias("claims")).join(years, "service_year")
    now = yearly.withColumnRenamed("year", "service_year")
    later = yearly.select(F.col("year").alias("next_year"), "procedure_code", F.col("price").alias("next_price"))
    change = F.col("next_price") - F.col("price")
    return billed.join(now, ["service_year", "procedure_code"], "left").join(later, ["next_year", "procedure_code"], "left").select(
        "service_year",
        "procedure_code",
        "next_year",
        "claims",
        "price",
        "next_price",
        safe_div(change, F.col("price")).alias("price_change_pct"),
        (F.col("claims") * change).alias("cost_change"),
    )
