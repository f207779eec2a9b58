"""Provider scoring and segmentation over provider KPI rows.

Ranks and percentiles are global over all providers; they come from
``functions.ranking`` so no step funnels the provider table through one task.
One-row statistics (minimum, maximum, mean, deviation, quantiles) are scalar
subqueries that Spark evaluates once and inlines into the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.parse import money_total, safe_div, with_scalar
from claimwise.functions.ranking import (
    average_rank_pct,
    exact_quantiles,
    percent_rank_of,
    with_rank_stats,
    with_rank_stats_many,
)
from claimwise.operators.kpis import members_together
from claimwise.session import checkpointed

PROVIDER_KEYS = ["provider_id", "provider_name", "region"]
KPI_MEASURES = [
    "denial_flag",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "member_responsibility",
    "member_months",
    "medicare_benchmark_amount",
]


def provider_kpis(claims: DataFrame) -> DataFrame:
    """Financial KPIs per provider and region, with benchmark variance computed per region."""
    agg = members_together(claims, [*PROVIDER_KEYS, *KPI_MEASURES]).groupBy(*PROVIDER_KEYS).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("denial_flag").cast("bigint").alias("denied_claims"),
        money_total("billed_amount").alias("total_billed"),
        money_total("allowed_amount").alias("total_allowed"),
        money_total("paid_amount").alias("total_paid"),
        money_total("member_responsibility").alias("member_responsibility"),
        F.max("member_months").cast("bigint").alias("member_months"),
        F.countDistinct("member_id").alias("unique_members"),
        money_total("medicare_benchmark_amount").alias("medicare_benchmark_total"),
    )
    variance = F.col("total_allowed") - F.col("medicare_benchmark_total")
    return agg.select(
        "*",
        safe_div(F.col("total_paid"), F.col("total_claims")).alias("average_cost_per_claim"),
        safe_div(F.col("total_paid"), F.col("total_billed")).alias("reimbursement_rate"),
        safe_div(F.col("total_allowed"), F.col("total_billed")).alias("allowed_rate"),
        safe_div(F.col("denied_claims"), F.col("total_claims")).alias("denial_rate"),
        safe_div(F.col("total_paid"), F.col("member_months")).alias("pmpm_contribution"),
        variance.alias("benchmark_variance_amount"),
        safe_div(variance, F.col("medicare_benchmark_total")).alias("benchmark_variance_pct"),
    )


def _with_abs_variance(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("_abs_variance_pct", F.abs(F.col("benchmark_variance_pct")))


def add_efficiency(
    kpis: DataFrame,
    weights: tuple[float, float, float, float] = (0.35, 0.20, 0.25, 0.20),
    high_score: float = 0.75,
    medium_score: float = 0.55,
    high_denial: float = 0.18,
    high_variance: float = 0.30,
) -> DataFrame:
    """KPI rows plus ``efficiency_score``, ``efficiency_rank`` and ``financial_risk``.

    r(x) is the mean of the 1-based ranks tied rows occupy, over the count of
    non-NULL x. The score weights r of cost per claim, denial rate, PMPM and
    absolute variance; higher is worse. Rank and tiers use the score rounded to
    10 decimals so float noise cannot split ties.
    """
    base = checkpointed(_with_abs_variance(kpis))
    measures = ["average_cost_per_claim", "denial_rate", "pmpm_contribution", "_abs_variance_pct"]
    df = with_rank_stats_many(base, measures, [f"_r{i}" for i in range(len(measures))])
    terms = [
        average_rank_pct(F.col(f"_r{i}_n_less"), F.col(f"_r{i}_n_leq"), F.col(f"_r{i}_n")) * F.lit(w)
        for i, w in enumerate(weights)
    ]
    score = terms[0] + terms[1] + terms[2] + terms[3]
    df = df.withColumn("efficiency_score", score).withColumn("_score10", F.round(score, 10))
    df = with_rank_stats(df, "_score10", prefix="_s")
    s = F.col("_score10")
    risk = (
        F.when(
            (s >= high_score)
            | (F.col("denial_rate") >= high_denial)
            | (F.col("_abs_variance_pct") >= high_variance),
            F.lit("High"),
        )
        .when(s >= medium_score, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    out = df.withColumn("efficiency_rank", F.col("_s_dense").cast("int")).withColumn("financial_risk", risk)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def provider_efficiency(kpis: DataFrame) -> DataFrame:
    return add_efficiency(kpis).select(*PROVIDER_KEYS, "efficiency_score", "efficiency_rank", "financial_risk")


def reimbursement_severity(kpis: DataFrame) -> DataFrame:
    """Deviation score min(100·|variance pct|, 100) and its severity band (NULL variance counts as 0)."""
    v = F.coalesce(F.abs(F.col("benchmark_variance_pct")), F.lit(0.0))
    severity = (
        F.when(v >= 0.35, F.lit("Critical"))
        .when(v >= 0.20, F.lit("High"))
        .when(v >= 0.10, F.lit("Moderate"))
        .otherwise(F.lit("Normal"))
    )
    return kpis.select(
        *PROVIDER_KEYS,
        F.least(v * 100.0, F.lit(100.0)).alias("reimbursement_deviation_score"),
        severity.alias("reimbursement_deviation_severity"),
    )


def risk_tier(score: Column) -> Column:
    return (
        F.when(score >= 70, F.lit("Critical"))
        .when(score >= 45, F.lit("High"))
        .when(score >= 25, F.lit("Moderate"))
        .otherwise(F.lit("Low"))
    )


RISK_MEASURES = [
    ("average_cost_per_claim", 25.0),
    ("denial_rate", 25.0),
    ("pmpm_contribution", 20.0),
    ("_abs_variance_pct", 20.0),
    ("total_paid", 10.0),
]


def add_risk_score(kpis: DataFrame) -> DataFrame:
    """KPI rows plus the min-max weighted ``provider_risk_score`` (0-100) and ``provider_risk_tier``."""
    base = _with_abs_variance(kpis)
    bounds = base.agg(
        F.struct(*[F.min(m).alias(f"lo{i}") for i, (m, _) in enumerate(RISK_MEASURES)],
                 *[F.max(m).alias(f"hi{i}") for i, (m, _) in enumerate(RISK_MEASURES)]).alias("b")
    )
    df = with_scalar(base, "_bounds", bounds)
    score = None
    for i, (m, w) in enumerate(RISK_MEASURES):
        lo, hi = F.col(f"_bounds.lo{i}"), F.col(f"_bounds.hi{i}")
        scaled = F.when(lo.isNull() | hi.isNull() | (lo == hi), F.when(F.col(m).isNotNull(), F.lit(0.0))).otherwise(
            (F.col(m) - lo) / (hi - lo)
        )
        term = scaled * F.lit(w)
        score = term if score is None else score + term
    rounded = F.bround(score, 2)
    out = df.withColumn("provider_risk_score", rounded).withColumn("provider_risk_tier", risk_tier(rounded))
    return out.drop("_abs_variance_pct", "_bounds")


def provider_risk_score(kpis: DataFrame) -> DataFrame:
    return add_risk_score(kpis).select(*PROVIDER_KEYS, "provider_risk_score", "provider_risk_tier")


def high_cost_providers(kpis: DataFrame, quantile: float = 0.90) -> DataFrame:
    """Flag providers whose total paid is at or above the interpolated ``quantile`` of all providers."""
    df = with_scalar(kpis, "_t", exact_quantiles(kpis, "total_paid", [quantile]))
    return df.select(
        *PROVIDER_KEYS,
        "total_paid",
        F.when(F.col("total_paid") >= F.col("_t"), F.lit(1)).otherwise(F.lit(0)).alias("high_cost_provider_flag"),
    )


def provider_risk_percent_rank(kpis: DataFrame) -> DataFrame:
    """Risk score from five SQL percent ranks with the same weights; tier from the unrounded score."""
    base = _with_abs_variance(kpis)
    df = with_rank_stats_many(base, [m for m, _ in RISK_MEASURES], [f"_p{i}" for i in range(len(RISK_MEASURES))])
    raw = None
    for i, (m, w) in enumerate(RISK_MEASURES):
        term = percent_rank_of(F.col(f"_p{i}_n_less"), F.col(f"_p{i}_n")) * F.lit(w / 100.0)
        raw = term if raw is None else raw + term
    raw = raw * 100.0
    return df.select(
        *PROVIDER_KEYS,
        F.round(raw, 2).alias("provider_risk_score"),
        risk_tier(raw).alias("provider_risk_tier"),
    )


# --- clustering ------------------------------------------------------------------------------

CLUSTER_FEATURES = [
    "total_paid",
    "average_cost_per_claim",
    "reimbursement_rate",
    "denial_rate",
    "pmpm_contribution",
    "benchmark_variance_pct",
    "efficiency_score",
]


def standardized_features(df: DataFrame, features: list[str]) -> DataFrame:
    """(x - mean) / population sd per feature, NULL or infinite taken as 0, 0 when sd is 0."""
    cleaned = df
    for f in features:
        x = F.col(f).cast("double")
        cleaned = cleaned.withColumn(
            f"_x_{f}", F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)
        )
    moments = cleaned.agg(
        F.struct(
            *[F.avg(f"_x_{f}").alias(f"m{i}") for i, f in enumerate(features)],
            *[F.stddev_pop(f"_x_{f}").alias(f"s{i}") for i, f in enumerate(features)],
        ).alias("m")
    )
    out = with_scalar(cleaned, "_moments", moments)
    for i, f in enumerate(features):
        mean, sd = F.col(f"_moments.m{i}"), F.col(f"_moments.s{i}")
        out = out.withColumn(
            f"_z_{f}",
            F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(f"_x_{f}") - mean) / sd),
        )
    return out.drop(*[f"_x_{f}" for f in features], "_moments")


def _nearest(centers: list[list[float]], cols: list[str]) -> Column:
    """The nearest center as (d: squared Euclidean distance, j: index), ties to the smaller index."""
    found = [
        F.struct(sum(((F.col(name) - F.lit(x)) ** 2 for name, x in zip(cols, c)), F.lit(0.0)).alias("d"), F.lit(j).alias("j"))
        for j, c in enumerate(centers)
    ]
    return F.least(*found) if len(found) > 1 else found[0]


def settle_clusters(rows: DataFrame, centers: list[list[float]], cols: list[str]) -> DataFrame:
    """Lloyd steps from ``centers`` until every row sits with its nearest member mean: adds ``_near``.

    A cluster left without rows restarts at the row farthest from its center, so
    none stays empty while there are enough different rows. Every step lowers the
    total distance, and the steps end when it falls no further.
    """
    lowest = float("inf")
    while True:
        assigned = rows.withColumn("_near", _nearest(centers, cols))
        groups = (
            assigned.groupBy("_near.j")
            .agg(F.sum("_near.d").alias("cost"), F.max(F.struct("_near.d", *cols)).alias("far"), *[F.avg(c).alias(c) for c in cols])
            .collect()
        )
        means = {r["j"]: [float(r[c]) for c in cols] for r in groups}
        empty = [j for j in range(len(centers)) if j not in means]
        far = max((r["far"] for r in groups), default=None)
        if empty and far and far["d"] > 0:
            means[empty[0]] = [float(far[c]) for c in cols]
        following = [means.get(j, c) for j, c in enumerate(centers)]
        cost = sum(r["cost"] for r in groups)
        moved = max(abs(x - y) for old, new in zip(centers, following) for x, y in zip(old, new))
        if moved < 1e-12 or cost >= lowest:
            return assigned
        centers, lowest = following, cost


def provider_clusters(kpis_with_efficiency: DataFrame, n_clusters: int = 4, seed: int = 42, n_starts: int = 10) -> DataFrame:
    """K-means clusters of providers on seven standardized financial features.

    MLlib fits from ``n_starts`` seeds and the lowest within-cluster cost wins.
    Lloyd steps then run until every provider sits with its nearest member mean,
    and clusters are renumbered by ascending mean total paid. Fitting triggers
    Spark jobs; each works on the provider table, never on claims.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    zcols = [f"_z_{f}" for f in CLUSTER_FEATURES]
    base = standardized_features(kpis_with_efficiency, CLUSTER_FEATURES)
    rows = base.count()
    if rows == 0:
        return kpis_with_efficiency.select(*PROVIDER_KEYS, F.lit(None).cast("int").alias("provider_cluster")).limit(0)
    k = min(n_clusters, rows)
    feats = VectorAssembler(inputCols=zcols, outputCol="_features").transform(base).persist()
    centers = [[0.0] * len(zcols)]
    if k > 1:
        best = None
        for start in range(n_starts):
            model = KMeans(k=k, seed=seed + start, maxIter=40, tol=1e-6, featuresCol="_features").fit(feats)
            cost = model.summary.trainingCost
            if best is None or cost < best:
                best, centers = cost, [list(map(float, c)) for c in model.clusterCenters()]
    assigned = settle_clusters(feats, centers, zcols).withColumn("_c", F.col("_near.j"))
    order = (
        assigned.groupBy("_c")
        .agg(F.avg("total_paid").alias("_mean_paid"))
        .orderBy(F.col("_mean_paid").asc_nulls_first(), "_c")
        .collect()
    )
    relabel = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r["_c"]), F.lit(i))])
    return assigned.select(*PROVIDER_KEYS, relabel[F.col("_c")].cast("int").alias("provider_cluster"))


def attach_clusters(scored: DataFrame, clustered: DataFrame) -> DataFrame:
    """Scored provider rows with their ``provider_cluster`` (keys match NULL-safely)."""
    renamed = clustered.select(*[F.col(k).alias(f"_c_{k}") for k in PROVIDER_KEYS], "provider_cluster")
    cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in PROVIDER_KEYS]
    return scored.join(renamed, cond, "inner").drop(*[f"_c_{k}" for k in PROVIDER_KEYS])


SEGMENT_LABELS = [
    "High-cost provider segment",
    "Denial-risk provider segment",
    "Efficient provider segment",
    "Benchmark-variance segment",
]
DEFAULT_SEGMENT = "Moderate-risk provider segment"


def provider_segments(clustered: DataFrame) -> DataFrame:
    """Business label per cluster: the first matching extreme wins; a taken cluster leaves a label unused.

    ``clustered`` carries provider_cluster and the KPI and efficiency columns.
    """
    stats = clustered.groupBy("provider_cluster").agg(
        F.avg("total_paid").alias("paid"),
        F.avg("denial_rate").alias("denial"),
        F.avg("efficiency_score").alias("eff"),
        F.abs(F.avg("benchmark_variance_pct")).alias("var"),
    )
    neg_id = -F.col("provider_cluster")

    def known(mean: str, tie: Column) -> Column:
        """Sort key of a cluster; one without the mean doesn't compete."""
        return F.when(F.col(mean).isNotNull(), F.struct(F.col(mean), tie))

    extremes = stats.agg(
        F.struct(
            F.max_by("provider_cluster", known("paid", neg_id)).alias("c0"),
            F.max_by("provider_cluster", known("denial", neg_id)).alias("c1"),
            F.min_by("provider_cluster", known("eff", F.col("provider_cluster"))).alias("c2"),
            F.max_by("provider_cluster", known("var", neg_id)).alias("c3"),
        )
    )
    clustered = with_scalar(clustered, "_extremes", extremes)
    label = None
    for i, text in enumerate(SEGMENT_LABELS):
        cond = F.col("provider_cluster") == F.col(f"_extremes.c{i}")
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    label = label.otherwise(F.lit(DEFAULT_SEGMENT))
    return clustered.select(*PROVIDER_KEYS, "provider_cluster", label.alias("provider_segment"))
