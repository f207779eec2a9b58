"""Anomaly detection: claim billing outliers, risky providers and monthly trend breaks.

Population statistics over all claims are one-row aggregates used as scalar
subqueries; quantile fences come from the exact distributed quantile helper.
Monthly statistics are windows partitioned by metric over one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.parse import month_text, money_total, safe_div, with_scalar
from claimwise.functions.ranking import exact_quantiles

ANOMALY_COLUMNS = [
    ("anomaly_type", "string"),
    ("entity_type", "string"),
    ("entity_id", "string"),
    ("service_month", "date"),
    ("metric", "string"),
    ("metric_value", "double"),
    ("severity", "string"),
    ("rationale", "string"),
]
SEVERITY_ORDER = {"High": 0, "Medium": 1, "Low": 2}


def zscore_expr(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, 0 when sd is 0 or undefined."""
    return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((x - mean) / sd)


def with_moments(df: DataFrame, col: str, name: str = "_mom") -> DataFrame:
    """Attach struct ``name`` (mean, sd) of ``col`` over all rows, population deviation."""
    return with_scalar(
        df,
        name,
        df.agg(F.struct(F.avg(F.col(col).cast("double")).alias("mean"), F.stddev_pop(F.col(col).cast("double")).alias("sd"))),
    )


def billed_zscore(claims: DataFrame) -> DataFrame:
    """Population z-score of each claim's billed amount (0 for every claim when sd is 0)."""
    billed = F.col("billed_amount").cast("double")
    return with_moments(claims, "billed_amount").select(
        "claim_id",
        billed.alias("billed_amount"),
        zscore_expr(billed, F.col("_mom.mean"), F.col("_mom.sd")).alias("billed_zscore"),
    )


def with_iqr_fences(claims: DataFrame, col: str, multiplier: float, name: str = "_fence") -> DataFrame:
    """Attach struct ``name`` (lower, upper) of interquartile fences from interpolated quartiles."""
    q = exact_quantiles(claims.select(F.col(col).cast("double").alias(col)), col, [0.25, 0.75])
    iqr = F.col("q_1") - F.col("q_0")
    fences = q.select(
        F.struct((F.col("q_0") - iqr * multiplier).alias("lower"), (F.col("q_1") + iqr * multiplier).alias("upper"))
    )
    return with_scalar(claims, name, fences)


def iqr_outliers(claims: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Flag claims whose billed amount lies strictly outside the interquartile fences."""
    billed = F.col("billed_amount").cast("double")
    lower, upper = F.col("_fence.lower"), F.col("_fence.upper")
    return with_iqr_fences(claims, "billed_amount", multiplier).select(
        "claim_id",
        billed.alias("billed_amount"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        F.coalesce((billed < lower) | (billed > upper), F.lit(False)).alias("iqr_outlier"),
    )


def anomalous_claims(
    claims: DataFrame, z_threshold: float = 4.0, iqr_multiplier: float = 3.0, high_z: float = 5.0, cap: int = 150
) -> DataFrame:
    """The ``cap`` largest high-billed claims (z-score or extreme fence), with severity and rationale.

    The cap is the report's feature; ``orderBy().limit()`` runs as a distributed
    top-k, each task keeping only its ``cap`` best rows.
    """
    billed = F.col("billed_amount").cast("double")
    z = zscore_expr(billed, F.col("_mom.mean"), F.col("_mom.sd"))
    stats = with_iqr_fences(with_moments(claims, "billed_amount"), "billed_amount", iqr_multiplier)
    scored = stats.select("claim_id", "service_month", billed.alias("billed"), z.alias("z"), "_fence")
    candidates = scored.where(
        (F.col("z") > z_threshold) | (F.col("billed") < F.col("_fence.lower")) | (F.col("billed") > F.col("_fence.upper"))
    )
    top = candidates.orderBy(F.col("billed").desc(), F.col("claim_id").asc()).limit(cap)
    return top.select(
        F.lit("High billed claim").alias("anomaly_type"),
        F.lit("claim").alias("entity_type"),
        F.col("claim_id").alias("entity_id"),
        "service_month",
        F.lit("billed_amount").alias("metric"),
        F.col("billed").alias("metric_value"),
        F.when(F.col("z") > high_z, F.lit("High")).otherwise(F.lit("Medium")).alias("severity"),
        F.format_string("Claim billed amount z-score %.2f.", F.round(F.col("z"), 2)).alias("rationale"),
    )


def _pct_text(x: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x), F.lit("nan%")).otherwise(F.format_string("%.1f%%", F.round(x * 100, 1)))


def anomalous_providers(
    kpis_with_efficiency: DataFrame, denial_z: float = 2.0, variance_threshold: float = 0.25
) -> DataFrame:
    """Providers flagged by denial z-score, absolute benchmark variance or a High risk tier."""
    z = zscore_expr(F.col("denial_rate"), F.col("_mom.mean"), F.col("_mom.sd"))
    flagged = with_moments(kpis_with_efficiency, "denial_rate").where(
        (z > denial_z)
        | (F.abs(F.col("benchmark_variance_pct")) > variance_threshold)
        | (F.col("financial_risk") == "High")
    )
    pmpm = F.col("pmpm_contribution")
    pmpm_text = F.when(pmpm.isNull() | F.isnan(pmpm), F.lit("nan")).otherwise(F.format_number(F.round(pmpm, 2), 2))
    rationale = F.concat(
        F.lit("Denial rate "),
        _pct_text(F.col("denial_rate")),
        F.lit(", benchmark variance "),
        _pct_text(F.col("benchmark_variance_pct")),
        F.lit(", PMPM contribution $"),
        pmpm_text,
        F.lit("."),
    )
    return flagged.select(
        F.lit("Provider financial risk").alias("anomaly_type"),
        F.lit("provider").alias("entity_type"),
        F.col("provider_id").alias("entity_id"),
        F.lit(None).cast("date").alias("service_month"),
        F.lit("composite_provider_risk").alias("metric"),
        F.col("efficiency_score").cast("double").alias("metric_value"),
        F.col("financial_risk").alias("severity"),
        rationale.alias("rationale"),
    )


TREND_METRICS = ["total_paid", "pmpm", "denial_rate"]


def monthly_metric_zscores(monthly: DataFrame, metrics: list[str]) -> DataFrame:
    """Long rows (service_month, metric, value, z) over months with a non-NULL value per metric."""
    long = monthly.select(
        "service_month",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("_m"),
    ).select("service_month", "_m.metric", "_m.value")
    long = long.where(F.col("value").isNotNull())
    per_metric = Window.partitionBy("metric")
    return long.withColumn(
        "z", zscore_expr(F.col("value"), F.avg("value").over(per_metric), F.stddev_pop("value").over(per_metric))
    )


def monthly_trend_breaks(monthly: DataFrame, threshold: float = 2.0, high: float = 2.5) -> DataFrame:
    """Months whose total paid, PMPM or denial rate deviates by more than ``threshold`` deviations."""
    z = monthly_metric_zscores(monthly, TREND_METRICS).where(F.abs(F.col("z")) > threshold)
    return z.select(
        F.lit("Monthly trend break").alias("anomaly_type"),
        F.lit("month").alias("entity_type"),
        month_text("service_month").alias("entity_id"),
        "service_month",
        "metric",
        F.col("value").alias("metric_value"),
        F.when(F.abs(F.col("z")) > high, F.lit("High")).otherwise(F.lit("Medium")).alias("severity"),
        F.format_string("%s z-score %.2f.", F.col("metric"), F.round(F.col("z"), 2)).alias("rationale"),
    )


def severity_rank(c: Column) -> Column:
    return F.when(c == "High", 0).when(c == "Medium", 1).when(c == "Low", 2).otherwise(3)


def anomaly_queue(claim_rows: DataFrame, provider_rows: DataFrame, month_rows: DataFrame) -> DataFrame:
    """All anomaly rows in one typed queue, ordered by severity then anomaly type."""
    cols = [F.col(c).cast(t).alias(c) for c, t in ANOMALY_COLUMNS]
    queue = claim_rows.select(*cols).unionByName(provider_rows.select(*cols)).unionByName(month_rows.select(*cols))
    return queue.orderBy(severity_rank(F.col("severity")), "anomaly_type", "entity_id", "metric")


def anomaly_candidates(
    claims: DataFrame, z_threshold: float = 4.0, denial_threshold: float = 0.18, variance_threshold: float = 0.25,
    pmpm_z: float = 2.0,
) -> DataFrame:
    """Uncapped candidates: high-billed claims, providers with high denial or variance, PMPM spike months."""
    billed = F.col("billed_amount").cast("double")
    sd = F.col("_mom.sd")
    z = (billed - F.col("_mom.mean")) / sd
    claim_part = with_moments(claims, "billed_amount").where(sd.isNotNull() & (sd != 0) & (z > z_threshold)).select(
        F.lit("High billed claim").alias("anomaly_type"),
        F.col("claim_id").alias("entity_id"),
        billed.alias("metric_value"),
        z.alias("z_score"),
    )
    prov = claims.groupBy("provider_id", "provider_name").agg(
        F.avg("denial_flag").cast("double").alias("denial"),
        money_total("allowed_amount").alias("allowed"),
        money_total("medicare_benchmark_amount").alias("bench"),
    )
    pct = safe_div(F.col("allowed") - F.col("bench"), F.col("bench"))
    provider_part = prov.where((F.col("denial") >= denial_threshold) | (F.abs(pct) >= variance_threshold)).select(
        F.lit("Provider financial risk").alias("anomaly_type"),
        F.col("provider_id").alias("entity_id"),
        pct.alias("metric_value"),
        F.lit(None).cast("double").alias("z_score"),
    )
    months = claims.groupBy("service_month").agg(
        safe_div(money_total("paid_amount"), F.max("member_months")).alias("pmpm")
    )
    mz = monthly_metric_zscores(months, ["pmpm"]).where(F.abs(F.col("z")) > pmpm_z)
    month_part = mz.select(
        F.lit("Monthly PMPM spike").alias("anomaly_type"),
        month_text("service_month").alias("entity_id"),
        F.col("value").alias("metric_value"),
        F.col("z").alias("z_score"),
    )
    return claim_part.unionByName(provider_part).unionByName(month_part)
