"""Claim result tables that share one materialized copy of the clean claims.

Jobs that produce many tables (the end-to-end run, the executive summary)
read and clean the extracts once: the clean claims are checkpointed in the
shared folder and every result table is planned from that copy. Small
provider-level tables that feed several rankings are checkpointed too.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import anomalies, forecast, kpis, pricing, providers, scenarios
from claimwise.plans import claims_inputs
from claimwise.session import checkpointed


class ClaimResults:
    """Lazily built claim result tables over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, clean: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._clean = clean

    @cached_property
    def clean(self) -> DataFrame:
        if self._clean is not None:
            return self._clean
        return checkpointed(claims_inputs.cleaned_claims(self.spark, self.data_dir))

    @cached_property
    def benchmarks(self) -> DataFrame:
        return claims_inputs.benchmark_table(self.spark, self.data_dir)

    @cached_property
    def priced(self) -> DataFrame:
        fee = pricing.apply_fee_schedule(self.clean, claims_inputs.fee_schedule(self.spark, self.data_dir))
        return pricing.enrich_with_benchmarks(fee, self.benchmarks)

    @cached_property
    def monthly(self) -> DataFrame:
        return kpis.monthly_trends(self.clean)

    @cached_property
    def provider_kpis(self) -> DataFrame:
        return checkpointed(providers.provider_kpis(self.priced))

    @cached_property
    def scored(self) -> DataFrame:
        return checkpointed(providers.add_efficiency(self.provider_kpis))

    @cached_property
    def risk(self) -> DataFrame:
        return providers.provider_risk_score(self.provider_kpis)

    @cached_property
    def benchmarking(self) -> DataFrame:
        return kpis.reimbursement_benchmarking(self.priced)

    @cached_property
    def drivers(self) -> DataFrame:
        return kpis.cost_drivers(self.priced)

    @cached_property
    def utilization(self) -> DataFrame:
        return kpis.utilization_summary(self.clean)

    @cached_property
    def queue(self) -> DataFrame:
        return anomalies.anomaly_queue(
            anomalies.anomalous_claims(self.clean),
            anomalies.anomalous_providers(self.scored),
            anomalies.monthly_trend_breaks(self.monthly),
        )

    @cached_property
    def forecast(self) -> DataFrame:
        return forecast.forecast_monthly(self.monthly)

    @cached_property
    def scenario_parts(self) -> tuple[DataFrame, list[scenarios.Scenario]]:
        return scenarios.standard_scenarios(self.priced)

    @cached_property
    def scenario_rollup(self) -> DataFrame:
        marked, scns = self.scenario_parts
        return checkpointed(scenarios.provider_rollup(marked, scns))

    @cached_property
    def scenario_summary(self) -> DataFrame:
        return scenarios.scenario_summary(self.scenario_rollup, self.scenario_parts[1])

    @cached_property
    def clusters(self) -> DataFrame:
        return checkpointed(providers.provider_clusters(self.scored))

    @cached_property
    def segments(self) -> DataFrame:
        return providers.provider_segments(providers.attach_clusters(self.scored, self.clusters))
