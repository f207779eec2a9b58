"""What-if repricing: deterministic projections of paid and allowed amounts, rolled up.

All four standard scenarios are computed as columns of one projection over the
claims and aggregated in a single shuffle per rollup grain, rather than one
copy of the claims per scenario. Risk ranks are dense ranks within each
scenario from the distributed rank helper.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.parse import div_or_zero, safe_div, with_scalar
from claimwise.functions.ranking import with_rank_stats
from claimwise.session import checkpointed

ROLLUP_KEYS = ["provider_id", "provider_name", "service_category"]


def scenario_baseline(claims: DataFrame) -> DataFrame:
    """Per claim: the benchmark used for repricing, baseline paid and baseline benchmark variance."""
    bench = F.coalesce(F.col("cms_avg_medicare_allowed"), F.col("medicare_benchmark_amount").cast("double"))
    allowed = F.col("allowed_amount").cast("double")
    return claims.select(
        "claim_id",
        "provider_id",
        "provider_name",
        "service_category",
        "denial_flag",
        allowed.alias("allowed_amount"),
        "member_months",
        bench.alias("scenario_benchmark_amount"),
        F.col("paid_amount").cast("double").alias("baseline_paid_amount"),
        (allowed - bench).alias("baseline_benchmark_variance"),
    )


@dataclass(frozen=True)
class Scenario:
    """One repricing rule: a key, display names and the simulated (paid, allowed) expressions."""

    key: str
    name: str
    scenario_type: str
    summary_name: str
    paid: Column
    allowed: Column
    affected: Column | None = None


def rate_change(r: float = 0.05) -> Scenario:
    denied = F.col("denial_flag") == 1
    paid = F.when(denied, F.lit(0.0)).otherwise(F.greatest(F.col("baseline_paid_amount") * (1 + r), F.lit(0.0)))
    allowed = F.when(denied, F.col("allowed_amount")).otherwise(F.greatest(F.col("allowed_amount") * (1 + r), F.lit(0.0)))
    return Scenario("rate", f"Reimbursement rate change {r:+.0%}", "rate_change", f"Rate Change {r:+.0%}", paid, allowed)


def utilization_change(u: float = 0.10) -> Scenario:
    paid = F.col("baseline_paid_amount") * (1 + u)
    allowed = F.col("allowed_amount") * (1 + u)
    return Scenario("util", f"Utilization change {u:+.0%}", "utilization_change", f"Utilization {u:+.0%}", paid, allowed)


def contract_change(affected: Column, c: float = -0.05) -> Scenario:
    """Contract change for claims where ``affected`` is true (non-denied claims only)."""
    hit = affected & (F.col("denial_flag") != 1)
    paid = F.when(hit, F.greatest(F.col("baseline_paid_amount") * (1 + c), F.lit(0.0))).otherwise(F.col("baseline_paid_amount"))
    allowed = F.when(hit, F.greatest(F.col("allowed_amount") * (1 + c), F.lit(0.0))).otherwise(F.col("allowed_amount"))
    return Scenario(
        "contract",
        f"Provider contract change {c:+.0%}",
        "provider_contract_change",
        f"Top Provider Contract {c:+.0%}",
        paid,
        allowed,
        affected,
    )


def benchmark_alignment(a: float = 1.0) -> Scenario:
    denied = F.col("denial_flag") == 1
    new_allowed = F.col("scenario_benchmark_amount") * a
    ratio = div_or_zero(F.col("baseline_paid_amount"), F.col("allowed_amount"))
    paid = F.when(denied, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), new_allowed * ratio))
    allowed = F.when(denied, F.col("allowed_amount")).otherwise(new_allowed)
    return Scenario("align", f"Benchmark alignment {a:.0%}", "benchmark_alignment", "Medicare Benchmark Alignment", paid, allowed)


def top_paid_providers(claims: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` provider ids with the largest summed paid amount (ties by id; NULL id never chosen)."""
    totals = claims.where(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.sum("paid_amount").alias("_paid")
    )
    return totals.orderBy(F.col("_paid").desc(), F.col("provider_id").asc()).limit(n).select("provider_id")


def affected_marker(baseline: DataFrame, providers: DataFrame) -> DataFrame:
    """Baseline claims with ``_affected`` set when the provider is in ``providers`` (a bounded list)."""
    marks = providers.select(F.col("provider_id").alias("_affected_id")).distinct()
    # The list is a handful of ids chosen by a top-k, so it is broadcast.
    joined = baseline.join(F.broadcast(marks), baseline["provider_id"] == marks["_affected_id"], "left")
    return joined.withColumn("_affected", F.col("_affected_id").isNotNull()).drop("_affected_id")


def standard_scenarios(
    claims: DataFrame, provider_ids: list[str] | None = None, r: float = 0.05, u: float = 0.10, c: float = -0.05,
    a: float = 1.0,
) -> tuple[DataFrame, list[Scenario]]:
    """Baseline claims marked for the contract scenario, and the four standard scenarios."""
    base = scenario_baseline(claims)
    if provider_ids is None:
        affected_ids = top_paid_providers(claims)
    else:
        affected_ids = claims.sparkSession.createDataFrame([(p,) for p in provider_ids], "provider_id string")
    marked = affected_marker(base, affected_ids)
    scenarios = [rate_change(r), utilization_change(u), contract_change(F.col("_affected"), c), benchmark_alignment(a)]
    return marked, scenarios


def _simulated(marked: DataFrame, scenarios: list[Scenario]) -> DataFrame:
    cols = [F.col(c) for c in marked.columns]
    for s in scenarios:
        cols.append(s.paid.alias(f"_sp_{s.key}"))
        cols.append((s.allowed - F.col("scenario_benchmark_amount")).alias(f"_sv_{s.key}"))
    return marked.select(*cols)


def _rolled(marked: DataFrame, scenarios: list[Scenario], keys: list[str]) -> DataFrame:
    """One aggregation for all scenarios at grain ``keys``, then one row per (scenario, keys)."""
    sim = _simulated(marked, scenarios)
    aggs = [
        F.sum("baseline_paid_amount").alias("_bp"),
        F.sum("baseline_benchmark_variance").alias("_bv"),
        F.max("member_months").cast("bigint").alias("member_months"),
        F.count(F.lit(1)).alias("total_claims"),
        F.max(F.col("_affected").cast("int")).alias("_affected_any"),
    ]
    for s in scenarios:
        aggs += [F.sum(f"_sp_{s.key}").alias(f"_tp_{s.key}"), F.sum(f"_sv_{s.key}").alias(f"_tv_{s.key}")]
    agg = sim.groupBy(*keys).agg(*aggs)
    per_scenario = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s.name).alias("scenario_name"),
                    F.lit(s.scenario_type).alias("scenario_type"),
                    F.col(f"_tp_{s.key}").alias("simulated_paid_amount"),
                    F.col(f"_tv_{s.key}").alias("simulated_benchmark_variance"),
                    (F.col("_affected_any") if s.affected is not None else F.lit(None)).cast("int").alias(
                        "affected_provider_flag"
                    ),
                )
                for s in scenarios
            ]
        )
    ).alias("_s")
    long = agg.select(*keys, "_bp", "_bv", "member_months", "total_claims", per_scenario)
    dollar = F.col("_s.simulated_paid_amount") - F.col("_bp")
    return long.select(
        F.col("_s.scenario_name").alias("scenario_name"),
        F.col("_s.scenario_type").alias("scenario_type"),
        *keys,
        F.col("_bp").alias("baseline_paid_amount"),
        F.col("_s.simulated_paid_amount").alias("simulated_paid_amount"),
        F.col("_bv").alias("baseline_benchmark_variance"),
        F.col("_s.simulated_benchmark_variance").alias("simulated_benchmark_variance"),
        "member_months",
        "total_claims",
        dollar.alias("dollar_impact"),
        safe_div(dollar, F.col("_bp")).alias("percent_impact"),
        safe_div(dollar, F.col("member_months")).alias("pmpm_impact"),
        (F.col("_s.simulated_benchmark_variance") - F.col("_bv")).alias("benchmark_variance_impact"),
        F.col("_s.affected_provider_flag").alias("affected_provider_flag"),
    )


PROVIDER_ROLLUP_COLUMNS = [
    "scenario_name",
    "scenario_type",
    "provider_id",
    "provider_name",
    "service_category",
    "baseline_paid_amount",
    "simulated_paid_amount",
    "baseline_benchmark_variance",
    "simulated_benchmark_variance",
    "member_months",
    "total_claims",
    "dollar_impact",
    "percent_impact",
    "pmpm_impact",
    "benchmark_variance_impact",
    "risk_rank",
    "affected_provider_flag",
]


def provider_impacts(marked: DataFrame, scenarios: list[Scenario]) -> DataFrame:
    """Per scenario × provider × category: baseline vs simulated paid and variance, and impacts."""
    return _rolled(marked, scenarios, ROLLUP_KEYS)


def provider_rollup(marked: DataFrame, scenarios: list[Scenario]) -> DataFrame:
    """The provider impacts with the dense risk rank of each row within its scenario."""
    rolled = provider_impacts(marked, scenarios).withColumn("_abs6", F.round(F.abs(F.col("dollar_impact")), 6))
    rolled = checkpointed(rolled)
    ranked = with_rank_stats(rolled, "_abs6", descending=True, by=["scenario_name"], prefix="_rk")
    return ranked.withColumn("risk_rank", F.col("_rk_dense").cast("int")).select(*PROVIDER_ROLLUP_COLUMNS)


def service_rollup(marked: DataFrame, scenarios: list[Scenario]) -> DataFrame:
    """Per scenario × service category: the same measures, no rank."""
    rolled = _rolled(marked, scenarios, ["service_category"])
    return rolled.drop("affected_provider_flag")


def scenario_summary(provider_rows: DataFrame, scenarios: list[Scenario]) -> DataFrame:
    """One row per scenario: totals, impacts and the provider-category row with the largest impact."""
    names = F.create_map(*[x for s in scenarios for x in (F.lit(s.name), F.lit(s.summary_name))])
    top_key = F.struct(
        (-F.abs(F.col("dollar_impact"))).alias("a"),
        F.col("provider_id").alias("b"),
        F.col("provider_name").alias("c"),
        F.col("service_category").alias("d"),
    )
    agg = provider_rows.groupBy("scenario_name").agg(
        F.sum("baseline_paid_amount").alias("baseline_paid_amount"),
        F.sum("simulated_paid_amount").alias("simulated_paid_amount"),
        F.max("member_months").alias("_mm"),
        (F.sum("simulated_benchmark_variance") - F.sum("baseline_benchmark_variance")).alias("benchmark_variance_impact"),
        F.min_by(F.struct("provider_id", "provider_name", "dollar_impact"), top_key).alias("_top"),
    )
    dollar = F.col("simulated_paid_amount") - F.col("baseline_paid_amount")
    return agg.select(
        names[F.col("scenario_name")].alias("scenario_name"),
        "baseline_paid_amount",
        "simulated_paid_amount",
        dollar.alias("dollar_impact"),
        div_or_zero(dollar, F.col("baseline_paid_amount")).alias("percent_impact"),
        div_or_zero(dollar, F.col("_mm")).alias("pmpm_impact"),
        "benchmark_variance_impact",
        F.col("_top.provider_name").alias("top_affected_provider"),
        F.col("_top.provider_id").alias("top_affected_provider_id"),
        F.col("_top.dollar_impact").alias("top_provider_dollar_impact"),
    )


def combined_exposure(provider_rows: DataFrame, scenario_names: list[str], k: int = 12) -> DataFrame:
    """The ``k`` providers with the largest summed dollar impact over the named scenarios."""
    summed = (
        provider_rows.where(F.col("scenario_name").isin(scenario_names))
        .groupBy("provider_id", "provider_name")
        .agg(F.sum("dollar_impact").alias("dollar_impact"))
    )
    return summed.orderBy(F.abs(F.col("dollar_impact")).desc(), F.col("provider_id").asc(), F.col("provider_name").asc()).limit(k)


def top_exposure(provider_rows: DataFrame, alignment_name: str, k_dollar: int = 15, k_variance: int = 12) -> DataFrame:
    """Top rows by absolute dollar impact across scenarios, and alignment rows by absolute variance impact."""
    ties = [F.col("scenario_name").asc(), F.col("provider_id").asc(), F.col("provider_name").asc(), F.col("service_category").asc()]
    cols = ["scenario_name", "provider_id", "provider_name", "service_category", "dollar_impact", "benchmark_variance_impact"]
    by_dollar = provider_rows.orderBy(F.abs(F.col("dollar_impact")).desc(), *ties).limit(k_dollar).select(
        F.lit("dollar_impact").alias("list_name"), *cols
    )
    by_variance = (
        provider_rows.where(F.col("scenario_name") == alignment_name)
        .orderBy(F.abs(F.col("benchmark_variance_impact")).desc(), *ties)
        .limit(k_variance)
        .select(F.lit("benchmark_variance_impact").alias("list_name"), *cols)
    )
    return by_dollar.unionByName(by_variance)


def scenario_sensitivity(kpis: DataFrame, monthly: DataFrame, r: float = 0.05, u: float = 0.10) -> DataFrame:
    """Dollar and PMPM impact of a rate change and a utilization change, overall and per provider name.

    Effects add; they are not compounded.
    """
    overall = kpis.agg(F.sum("total_paid").alias("baseline_paid")).select(
        F.lit("All providers").alias("scope"), F.coalesce("baseline_paid", F.lit(0.0)).alias("baseline_paid")
    )
    per_name = (
        kpis.where(F.col("provider_name").isNotNull())
        .groupBy("provider_name")
        .agg(F.sum("total_paid").alias("baseline_paid"))
        .select(F.col("provider_name").alias("scope"), "baseline_paid")
    )
    scopes = with_scalar(overall.unionByName(per_name), "_m", monthly.agg(F.max("member_months")))
    m = F.col("_m")
    rate = F.col("baseline_paid") * r
    util = F.col("baseline_paid") * u
    return scopes.select(
        "scope",
        F.lit(float(r)).alias("rate_change"),
        F.lit(float(u)).alias("utilization_change"),
        "baseline_paid",
        rate.alias("rate_impact"),
        util.alias("utilization_impact"),
        safe_div(rate + util, m).alias("combined_pmpm_impact"),
    )
