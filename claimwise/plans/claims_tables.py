"""Flat-claims jobs: each function reads the input tables from ``data_dir`` and returns its result.

Queries over "clean claims" read only ``claims_raw``; queries over "priced
claims" also read ``fee_schedule`` and ``provider_service_prices`` and use the
claims after fee-schedule and provider-benchmark pricing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import anomalies, approx, care, case_mix, completion, denials, forecast, kpis, pricing, providers, scenarios
from claimwise.plans.claims_inputs import (
    benchmark_table,
    cleaned_claims,
    fee_priced_claims,
    fee_schedule,
    priced_claims,
    provider_service,
    raw_claims,
)
from claimwise.plans.claims_results import ClaimResults
from claimwise.session import checkpointed
from claimwise.sources.claims import claims_csv_scan as scan_claims


# --- sources and pricing --------------------------------------------------------------------

def claims_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_claims(raw_claims(spark, data_dir))


def fee_schedule_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_schedule(spark, data_dir)


def provider_service_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_service(spark, data_dir)


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_claims(spark, data_dir)


FEE_PRICED_COLUMNS = [
    "claim_id", "procedure_code", "medicare_benchmark_amount", "benchmark_source", "member_id", "provider_id",
    "service_month", "billed_amount", "allowed_amount", "paid_amount",
]
ENRICHED_COLUMNS = [
    "claim_id", "procedure_code", "allowed_amount", "paid_amount", "medicare_benchmark_amount", "benchmark_source",
    "cms_avg_submitted_charge", "cms_avg_medicare_allowed", "cms_avg_medicare_payment", "cms_allowed_variance",
    "cms_payment_variance", "cms_benchmark_source",
]


def apply_fee_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee-schedule pricing per claim: the benchmark, its source and the amounts it is compared with."""
    return fee_priced_claims(spark, data_dir).select(*FEE_PRICED_COLUMNS)


def weighted_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_table(spark, data_dir)


def enrich_with_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-benchmark enrichment per claim: averages, variances and benchmark sources."""
    return priced_claims(spark, data_dir).select(*ENRICHED_COLUMNS)


# --- aggregates ----------------------------------------------------------------------------

def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.claims_summary(cleaned_claims(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_trends(cleaned_claims(spark, data_dir))


def utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.utilization_summary(cleaned_claims(spark, data_dir))


def high_utilization_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.high_utilization_segments(cleaned_claims(spark, data_dir))


def reimbursement_benchmarking(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.reimbursement_benchmarking(priced_claims(spark, data_dir))


def reimbursement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.reimbursement_monthly(cleaned_claims(spark, data_dir))


def reimbursement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.reimbursement_trend(priced_claims(spark, data_dir))


def pmpm_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.pmpm_by_segment(cleaned_claims(spark, data_dir))


def denial_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.denial_analysis(cleaned_claims(spark, data_dir))


def cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.cost_drivers(priced_claims(spark, data_dir))


# --- providers -----------------------------------------------------------------------------

def provider_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider KPI rows, checkpointed: one row per provider and region, read by every ranking branch."""
    return checkpointed(providers.provider_kpis(priced_claims(spark, data_dir)))


def provider_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_kpi_table(spark, data_dir)


def provider_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.provider_efficiency(provider_kpi_table(spark, data_dir))


def reimbursement_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.reimbursement_severity(provider_kpi_table(spark, data_dir))


def provider_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.provider_risk_score(provider_kpi_table(spark, data_dir))


def high_cost_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.high_cost_providers(provider_kpi_table(spark, data_dir))


def provider_risk_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.provider_risk_percent_rank(provider_kpi_table(spark, data_dir))


def scored_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider KPI rows with efficiency columns (checkpointed, one row per provider and region)."""
    return checkpointed(providers.add_efficiency(provider_kpi_table(spark, data_dir)))


def provider_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.provider_clusters(scored_providers(spark, data_dir))


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_providers(spark, data_dir)
    clustered = providers.provider_clusters(scored)
    return providers.provider_segments(providers.attach_clusters(scored, clustered))


# --- anomalies and forecasts ------------------------------------------------------------------

def billed_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.billed_zscore(cleaned_claims(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the claims for the quartiles and again per claim, so they are materialized once."""
    return anomalies.iqr_outliers(ClaimResults(spark, data_dir).clean)


def anomalous_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the claims for moments, fences and the top claims, so they are materialized once."""
    return anomalies.anomalous_claims(ClaimResults(spark, data_dir).clean)


def anomalous_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomalous_providers(scored_providers(spark, data_dir))


def monthly_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.monthly_trend_breaks(kpis.monthly_trends(cleaned_claims(spark, data_dir)))


def anomaly_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the claims four times (statistics, fences, top claims, months), so they are materialized once."""
    return ClaimResults(spark, data_dir).queue


def anomaly_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_candidates(priced_claims(spark, data_dir))


def exp_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.exp_smoothing(kpis.monthly_trends(cleaned_claims(spark, data_dir)))


def forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_monthly(kpis.monthly_trends(cleaned_claims(spark, data_dir)))


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_claim_quantiles(cleaned_claims(spark, data_dir))


def approx_monthly_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_members(cleaned_claims(spark, data_dir))


def approx_top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_procedures(cleaned_claims(spark, data_dir))


# --- what-if repricing ----------------------------------------------------------------------

def scenario_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.scenario_baseline(priced_claims(spark, data_dir))


def _scenario_impacts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[scenarios.Scenario]]:
    """Provider impacts of all scenarios, without ranks, for the reports that don't show them."""
    marked, scns = scenarios.standard_scenarios(priced_claims(spark, data_dir))
    return scenarios.provider_impacts(marked, scns), scns


def _one_scenario(spark: SparkSession, data_dir: str, index: int) -> DataFrame:
    marked, scns = scenarios.standard_scenarios(priced_claims(spark, data_dir))
    return scenarios.provider_rollup(marked, [scns[index]])


def scenario_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_scenario(spark, data_dir, 0)


def scenario_utilization_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_scenario(spark, data_dir, 1)


def scenario_contract_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_scenario(spark, data_dir, 2)


def scenario_benchmark_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_scenario(spark, data_dir, 3)


def scenario_provider_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.provider_rollup(*scenarios.standard_scenarios(priced_claims(spark, data_dir)))


def scenario_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    marked, scns = scenarios.standard_scenarios(priced_claims(spark, data_dir))
    return scenarios.service_rollup(marked, scns)


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    impacts, scns = _scenario_impacts(spark, data_dir)
    return scenarios.scenario_summary(impacts, scns)


def scenario_combined_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    impacts, scns = _scenario_impacts(spark, data_dir)
    return scenarios.combined_exposure(impacts, [scns[0].name, scns[1].name])


def scenario_top_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    impacts, scns = _scenario_impacts(spark, data_dir)
    return scenarios.top_exposure(checkpointed(impacts), scns[3].name)


def scenario_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.scenario_sensitivity(
        provider_kpi_table(spark, data_dir), kpis.monthly_trends(cleaned_claims(spark, data_dir))
    )


def payment_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.payment_lag_summary(cleaned_claims(spark, data_dir))


# --- claims over time and case mix -----------------------------------------------------------
# Each of these reads the claims once; the small totals that it compares are saved.

def claims_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return completion.claims_completion(checkpointed(completion.payments_by_lag(cleaned_claims(spark, data_dir))))


def provider_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_mix.provider_case_mix(checkpointed(case_mix.provider_peer_costs(cleaned_claims(spark, data_dir))))


def pmpm_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    costs = case_mix.monthly_category_costs(cleaned_claims(spark, data_dir), ["service_category"])
    return case_mix.pmpm_change_drivers(checkpointed(costs))


def payer_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    costs = case_mix.monthly_category_costs(cleaned_claims(spark, data_dir), ["payer", "service_category"])
    return case_mix.payer_mix_trend(checkpointed(costs))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_backtest(kpis.monthly_trends(cleaned_claims(spark, data_dir)))


# --- care, denials and prices ------------------------------------------------------------------

def inpatient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the claims for the stays and for the latest service date, so the columns needed are saved once."""
    columns = ["claim_id", "member_id", "provider_id", "service_date", "service_category", "paid_amount"]
    return care.inpatient_readmissions(checkpointed(cleaned_claims(spark, data_dir).select(*columns)))


def provider_panel_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return care.provider_panel_costs(cleaned_claims(spark, data_dir))


def denial_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return denials.denial_rate_shifts(cleaned_claims(spark, data_dir))


def fee_schedule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.fee_schedule_impact(cleaned_claims(spark, data_dir), fee_schedule(spark, data_dir))
