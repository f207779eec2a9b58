"""Report jobs: the data behind the executive summary, charts, leaderboards and dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import fhir_gold, reports
from claimwise.plans import fhir_tables
from claimwise.plans.claims_results import ClaimResults
from claimwise.session import checkpointed


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ClaimResults(spark, data_dir)
    return reports.executive_kpis(
        r.monthly, r.forecast, r.provider_kpis, r.risk, r.drivers, r.scenario_summary, r.benchmarking, r.queue
    )


def utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.utilization_monthly(ClaimResults(spark, data_dir).utilization)


def variance_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.variance_by_service(ClaimResults(spark, data_dir).benchmarking)


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ClaimResults(spark, data_dir)
    services = fhir_tables.service_costs(spark, data_dir)
    return reports.leaderboards(r.provider_kpis, r.risk, r.queue, r.drivers, services)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ClaimResults(spark, data_dir)
    silver = fhir_tables.silver_tables(spark, data_dir)
    # Saved, as three tables read them.
    lines = checkpointed(fhir_gold.enriched_lines_wide(silver))
    basis = checkpointed(fhir_gold.claim_cost_basis(silver, lines))
    spend = fhir_gold.spending_concentration(silver, basis, fhir_gold.member_months(silver))
    patients = fhir_gold.patient_utilization(silver, lines)
    return reports.histograms(r.provider_kpis, spend, patients, fhir_gold.provider_population(silver, basis, lines))


def anomaly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_frequency(ClaimResults(spark, data_dir).queue)


def dashboard_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ClaimResults(spark, data_dir)
    return reports.dashboard_filter_values(r.provider_kpis, r.risk, r.benchmarking, r.queue)


def forecast_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.forecast_pivot(ClaimResults(spark, data_dir).forecast)


def population_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = fhir_tables.silver_tables(spark, data_dir)
    monthly = fhir_gold.monthly_reimbursement(silver)
    return reports.population_breakdowns(
        fhir_gold.high_cost_claims(fhir_gold.claim_cost_basis(silver)),
        monthly,
        silver["claim_line"],
        fhir_gold.pmpm_summary(monthly, fhir_gold.member_months(silver)),
        silver["claim_provider"],
    )
