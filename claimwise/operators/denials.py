"""Denial rates that rise against their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.parse import money_total, safe_div

DIMENSIONS = ["provider_id", "payer", "service_category", "procedure_code"]


def denial_rate_shifts(claims: DataFrame, least_claims: int = 10, limit: float = 2.0) -> DataFrame:
    """Each value's monthly denial rate against that of the twelve calendar months before.

    Covers providers, payers, service categories and procedures with ``least_claims``
    in the month and in its base. ``abnormal`` marks rates whose two-sample z-score
    is above ``limit``. Claims are counted per value and month before the months are
    compared, so a value has at most one row per calendar month there.
    """
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dimension_value")) for d in DIMENSIONS))
    denied = F.col("denial_flag") == 1
    monthly = claims.select("service_month", "denial_flag", "billed_amount", F.inline(values))
    monthly = monthly.groupBy("dimension", "dimension_value", "service_month").agg(
        F.count("*").alias("claims"),
        F.count_if(denied).alias("denied"),
        F.coalesce(money_total(F.when(denied, F.col("billed_amount"))), F.lit(0.0)).alias("denied_billed"),
    )
    number = F.year("service_month") * 12 + F.month("service_month")
    year_before = Window.partitionBy("dimension", "dimension_value").orderBy(number).rangeBetween(-12, -1)
    based = monthly.withColumn("base_claims", F.sum("claims").over(year_before)).withColumn("base_denied", F.sum("denied").over(year_before))
    based = based.where((F.col("claims") >= least_claims) & (F.col("base_claims") >= least_claims))
    rate, base_rate = safe_div(F.col("denied"), F.col("claims")), safe_div(F.col("base_denied"), F.col("base_claims"))
    share = safe_div(F.col("denied") + F.col("base_denied"), F.col("claims") + F.col("base_claims"))
    spread = F.sqrt(share * (1 - share) * (1 / F.col("claims") + 1 / F.col("base_claims")))
    score = F.coalesce(safe_div(rate - base_rate, spread), F.lit(0.0))
    return based.select(
        "dimension",
        "dimension_value",
        "service_month",
        "claims",
        "base_claims",
        rate.alias("denial_rate"),
        base_rate.alias("base_denial_rate"),
        score.alias("z_score"),
        (score > limit).alias("abnormal"),
        "denied_billed",
    )
