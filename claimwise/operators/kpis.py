"""Claims, utilization and reimbursement aggregates over clean claims.

All totals are exact decimal sums cast to double before any ratio. NULL group
keys are kept as their own groups so that totals always reconcile with the
claim count. ``member_months`` is a monthly denominator copied onto every
claim, so it is aggregated with MAX, never summed; groups spanning several
months therefore divide all months' spend by one month's membership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.parse import money_total, month_text, safe_div, with_scalar

SUMMARY_DIMENSIONS = [
    "service_month",
    "provider_id",
    "procedure_code",
    "diagnosis_code",
    "region",
    "payer",
    "service_category",
]


def members_together(claims: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the claims, with all claims of a member in one place.

    Distinct members are then counted where their claims are: the claims move as they
    are, not as wider sums for each group and member.
    """
    return claims.select("member_id", *columns).repartition("member_id")


def claims_summary(claims: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Totals and rates per value of each dimension, as one long table from one scan.

    Claims are first brought together by member. Members are then counted per value
    where their claims are, so a claim is moved once and not once per dimension.
    """
    dims = dimensions or SUMMARY_DIMENSIONS
    keyed = claims.select(
        *[(month_text(d) if d == "service_month" else F.col(d).cast("string")).alias(d) for d in dims],
        "member_id",
        "denial_flag",
        "billed_amount",
        "allowed_amount",
        "paid_amount",
        "member_responsibility",
    )
    values = F.array(*[F.struct(F.lit(i).alias("_dim"), F.col(d).alias("dimension_value")) for i, d in enumerate(dims)])
    measures = ["billed_amount", "allowed_amount", "paid_amount", "member_responsibility"]
    long = keyed.repartition("member_id").select("member_id", "denial_flag", *measures, F.inline(values))
    per_member = long.groupBy("_dim", "dimension_value", "member_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("denial_flag").alias("denied"), *[F.sum(c).alias(c) for c in measures]
    )
    grouped = per_member.groupBy("_dim", "dimension_value").agg(
        F.sum("claims").alias("total_claims"),
        F.sum("denied").cast("bigint").alias("denied_claims"),
        money_total("billed_amount").alias("total_billed"),
        money_total("allowed_amount").alias("total_allowed"),
        money_total("paid_amount").alias("total_paid"),
        money_total("member_responsibility").alias("member_responsibility"),
        F.count("member_id").alias("unique_members"),
    )
    names = F.array(*[F.lit(d) for d in dims])
    return grouped.select(
        names[F.col("_dim")].alias("dimension"),
        "dimension_value",
        "total_claims",
        "denied_claims",
        "total_billed",
        "total_allowed",
        "total_paid",
        "member_responsibility",
        "unique_members",
        safe_div(F.col("denied_claims"), F.col("total_claims")).alias("denial_rate"),
        safe_div(F.col("total_paid"), F.col("total_billed")).alias("paid_to_billed_rate"),
    )


def monthly_trends(claims: DataFrame) -> DataFrame:
    """Paid cost, denial rate, PMPM and claims per 1,000 members per service month (gaps not filled)."""
    measures = ["billed_amount", "allowed_amount", "paid_amount", "member_responsibility", "denial_flag", "member_months"]
    agg = members_together(claims, ["service_month", *measures]).groupBy("service_month").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.countDistinct("member_id").alias("unique_members"),
        money_total("billed_amount").alias("total_billed"),
        money_total("allowed_amount").alias("total_allowed"),
        money_total("paid_amount").alias("total_paid"),
        money_total("member_responsibility").alias("member_responsibility"),
        F.sum("denial_flag").cast("bigint").alias("denied_claims"),
        F.max("member_months").cast("bigint").alias("member_months"),
    )
    return with_monthly_rates(agg)


def with_monthly_rates(totals: DataFrame) -> DataFrame:
    """Add denial rate, paid per claim, PMPM and claims per 1,000 members to monthly totals."""
    return totals.select(
        "*",
        safe_div(F.col("denied_claims"), F.col("total_claims")).alias("denial_rate"),
        safe_div(F.col("total_paid"), F.col("total_claims")).alias("paid_per_claim"),
        safe_div(F.col("total_paid"), F.col("member_months")).alias("pmpm"),
        safe_div(F.col("total_claims") * 1000, F.col("member_months")).alias("claims_per_1000_members"),
    )


def utilization_summary(claims: DataFrame) -> DataFrame:
    """Visits, members, cost per visit and per member, and PMPM per service month and category."""
    keys = ["service_month", "service_category"]
    agg = members_together(claims, [*keys, "member_months", "paid_amount", "allowed_amount"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.countDistinct("member_id").alias("unique_members"),
        F.max("member_months").cast("bigint").alias("member_months"),
        money_total("paid_amount").alias("total_paid"),
        money_total("allowed_amount").alias("total_allowed"),
    )
    return agg.select(
        "service_month",
        "service_category",
        "claim_count",
        F.col("claim_count").alias("visits"),
        "unique_members",
        "member_months",
        "total_paid",
        "total_allowed",
        safe_div(F.col("claim_count"), F.col("unique_members")).alias("claims_per_member"),
        safe_div(F.col("claim_count") * 1000, F.col("member_months")).alias("visits_per_1000_members"),
        safe_div(F.col("total_paid"), F.col("claim_count")).alias("cost_per_visit"),
        safe_div(F.col("total_paid"), F.col("unique_members")).alias("cost_per_member"),
        safe_div(F.col("total_paid"), F.col("member_months")).alias("pmpm"),
    )


def high_utilization_segments(claims: DataFrame) -> DataFrame:
    """Visit rate and cost per visit per provider and service category (order by visit rate to rank)."""
    keys = ["provider_id", "provider_name", "service_category"]
    agg = members_together(claims, [*keys, "paid_amount", "member_months"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.countDistinct("member_id").alias("unique_members"),
        money_total("paid_amount").alias("total_paid"),
        F.max("member_months").cast("bigint").alias("member_months"),
    )
    return agg.select(
        "*",
        safe_div(F.col("claim_count") * 1000, F.col("member_months")).alias("visits_per_1000_members"),
        safe_div(F.col("total_paid"), F.col("claim_count")).alias("cost_per_visit"),
    )


def benchmark_flag(pct: F.Column, threshold: float = 0.20):
    return (
        F.when(pct > threshold, F.lit("Above benchmark"))
        .when(pct < -threshold, F.lit("Below benchmark"))
        .otherwise(F.lit("In range"))
    )


def reimbursement_benchmarking(claims: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Reimbursement rates and benchmark variance per provider, category, region and payer."""
    keys = ["provider_id", "provider_name", "service_category", "region", "payer"]
    agg = claims.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_claims"),
        money_total("billed_amount").alias("total_billed"),
        money_total("allowed_amount").alias("total_allowed"),
        money_total("paid_amount").alias("total_paid"),
        money_total("medicare_benchmark_amount").alias("medicare_benchmark_total"),
    )
    variance = F.col("total_allowed") - F.col("medicare_benchmark_total")
    pct = safe_div(variance, F.col("medicare_benchmark_total"))
    return agg.select(
        *keys,
        "total_claims",
        "total_billed",
        "total_allowed",
        "total_paid",
        "medicare_benchmark_total",
        safe_div(F.col("total_paid"), F.col("total_billed")).alias("paid_to_billed_rate"),
        safe_div(F.col("total_allowed"), F.col("total_billed")).alias("allowed_to_billed_rate"),
        variance.alias("benchmark_variance_amount"),
        pct.alias("benchmark_variance_pct"),
        benchmark_flag(pct, threshold).alias("benchmark_flag"),
    )


def reimbursement_monthly(claims: DataFrame) -> DataFrame:
    """Monthly billed, allowed and paid totals and reimbursement rates per provider."""
    agg = claims.groupBy("service_month", "provider_id", "provider_name").agg(
        money_total("billed_amount").alias("total_billed"),
        money_total("allowed_amount").alias("total_allowed"),
        money_total("paid_amount").alias("total_paid"),
        F.count(F.lit(1)).alias("total_claims"),
    )
    return agg.select(
        "*",
        safe_div(F.col("total_paid"), F.col("total_billed")).alias("paid_to_billed_rate"),
        safe_div(F.col("total_allowed"), F.col("total_billed")).alias("allowed_to_billed_rate"),
    )


def reimbursement_trend(claims: DataFrame) -> DataFrame:
    """Monthly reimbursement rates and benchmark variance per provider and service category."""
    agg = claims.groupBy("service_month", "provider_id", "provider_name", "service_category").agg(
        F.count(F.lit(1)).alias("total_claims"),
        money_total("billed_amount").alias("total_billed"),
        money_total("allowed_amount").alias("total_allowed"),
        money_total("paid_amount").alias("total_paid"),
        money_total("medicare_benchmark_amount").alias("_benchmark"),
    )
    return agg.select(
        "service_month",
        "provider_id",
        "provider_name",
        "service_category",
        "total_claims",
        "total_billed",
        "total_allowed",
        "total_paid",
        safe_div(F.col("total_paid"), F.col("total_billed")).alias("paid_to_billed_rate"),
        safe_div(F.col("total_allowed"), F.col("total_billed")).alias("allowed_to_billed_rate"),
        safe_div(F.col("total_allowed") - F.col("_benchmark"), F.col("_benchmark")).alias("benchmark_variance_pct"),
    )


def pmpm_by_segment(claims: DataFrame) -> DataFrame:
    """PMPM and visits per 1,000 members per month, payer, region and service category."""
    agg = claims.groupBy("service_month", "payer", "region", "service_category").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.countDistinct("member_id").alias("unique_members"),
        F.max("member_months").cast("bigint").alias("member_months"),
        money_total("paid_amount").alias("total_paid"),
    )
    return agg.select(
        "*",
        safe_div(F.col("total_paid"), F.col("member_months")).alias("pmpm"),
        safe_div(F.col("total_claims") * 1000, F.col("member_months")).alias("visits_per_1000_members"),
    )


def denial_analysis(claims: DataFrame, min_claims: int = 10) -> DataFrame:
    """Denial counts, rates and denied amounts per provider, payer and category with enough claims."""
    denied = F.col("denial_flag") == 1
    zero = F.lit(0).cast("decimal(18,2)")
    agg = claims.groupBy("provider_id", "provider_name", "payer", "service_category").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("denial_flag").cast("bigint").alias("denied_claims"),
        F.sum(F.when(denied, F.col("billed_amount")).otherwise(zero)).cast("double").alias("denied_billed_amount"),
        F.sum(F.when(denied, F.col("allowed_amount")).otherwise(zero)).cast("double").alias("denied_allowed_amount"),
        money_total("paid_amount").alias("_paid"),
    )
    return agg.where(F.col("total_claims") >= min_claims).select(
        "provider_id",
        "provider_name",
        "payer",
        "service_category",
        "total_claims",
        "denied_claims",
        safe_div(F.col("denied_claims"), F.col("total_claims")).alias("denial_rate"),
        F.coalesce("denied_billed_amount", F.lit(0.0)).alias("denied_billed_amount"),
        F.coalesce("denied_allowed_amount", F.lit(0.0)).alias("denied_allowed_amount"),
        safe_div(F.col("_paid"), F.col("total_claims")).alias("paid_per_claim"),
    )


def cost_drivers(claims: DataFrame) -> DataFrame:
    """Paid totals, share of all paid, denial rate and benchmark variance per category, provider and payer.

    The grand total is a scalar subquery, evaluated once and inlined, so no
    join or single-partition window is needed for the share.
    """
    keys = ["service_category", "provider_id", "provider_name", "payer"]
    agg = claims.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_claims"),
        money_total("paid_amount").alias("total_paid"),
        money_total("allowed_amount").alias("total_allowed"),
        F.avg("denial_flag").cast("double").alias("denial_rate"),
        (F.sum("paid_amount").cast("double") / F.count("paid_amount")).alias("avg_paid_per_claim"),
        money_total("medicare_benchmark_amount").alias("benchmark_total"),
    )
    agg = with_scalar(agg, "_grand", claims.agg(money_total("paid_amount").alias("_grand")))
    grand = F.col("_grand")
    variance = F.col("total_allowed") - F.col("benchmark_total")
    return agg.select(
        *keys,
        "total_claims",
        "total_paid",
        "total_allowed",
        "denial_rate",
        "avg_paid_per_claim",
        "benchmark_total",
        F.coalesce(safe_div(F.col("total_paid"), grand), F.lit(0.0)).alias("paid_share"),
        variance.alias("benchmark_variance_amount"),
        safe_div(variance, F.col("benchmark_total")).alias("benchmark_variance_pct"),
    )


def payment_lag_summary(claims: DataFrame, late_days: int = 120) -> DataFrame:
    """Days from service to payment per payer and service month.

    Claims without a paid date count in ``total_claims`` only. The median is an
    observed lag (the smallest with at least half of the lags at or below it),
    computed per group over distinct lag values.
    """
    from claimwise.functions.ranking import grouped_observed_quantile

    lagged = claims.select(
        "payer", "service_month", F.datediff("paid_date", "service_date").alias("lag_days")
    )
    keys = ["payer", "service_month"]
    agg = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count("lag_days").alias("dated_claims"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.count_if(F.col("lag_days") > late_days).alias("_late"),
    )
    median = grouped_observed_quantile(lagged, keys, "lag_days", 0.5, "median_lag_days")
    renamed = median.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "median_lag_days")
    joined = agg.join(renamed, [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in keys], "left")
    return joined.select(
        *keys,
        "total_claims",
        "dated_claims",
        "mean_lag_days",
        "median_lag_days",
        safe_div(F.col("_late"), F.col("dated_claims")).alias("late_share"),
    )
