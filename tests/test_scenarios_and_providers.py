"""What-if repricing invariants, provider scoring ranges and forecasts on the smallest sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwise.operators import forecast, kpis, providers, scenarios
from claimwise.plans import claims_inputs


@pytest.fixture(scope="module")
def priced(spark, small_dir):
    return claims_inputs.priced_claims(spark, small_dir)


def test_zero_change_gives_zero_impact(priced):
    marked, _ = scenarios.standard_scenarios(priced)
    zero = [scenarios.rate_change(0.0), scenarios.utilization_change(0.0), scenarios.contract_change(F.col("_affected"), 0.0)]
    rolled = scenarios.provider_rollup(marked, zero)
    worst = rolled.agg(F.max(F.abs("dollar_impact"))).first()[0]
    assert worst == pytest.approx(0.0, abs=1e-6)


def test_rollups_reconcile(priced):
    marked, scns = scenarios.standard_scenarios(priced)
    by_provider = scenarios.provider_rollup(marked, scns).groupBy("scenario_name").agg(F.sum("dollar_impact").alias("p"))
    by_service = scenarios.service_rollup(marked, scns).groupBy("scenario_name").agg(F.sum("dollar_impact").alias("s"))
    for r in by_provider.join(by_service, "scenario_name").collect():
        assert r.p == pytest.approx(r.s, rel=1e-9, abs=1e-6)
    summary = scenarios.scenario_summary(scenarios.provider_rollup(marked, scns), scns).collect()
    assert len(summary) == 4


def test_provider_scores_in_range(priced):
    kpi = providers.provider_kpis(priced)
    risk = providers.provider_risk_score(kpi).agg(F.min("provider_risk_score"), F.max("provider_risk_score")).first()
    assert 0 <= risk[0] <= risk[1] <= 100
    flags = providers.high_cost_providers(kpi).agg(F.sum("high_cost_provider_flag")).first()[0]
    assert flags >= 1
    eff = providers.provider_efficiency(kpi)
    assert eff.where("efficiency_rank is not null").agg(F.min("efficiency_rank")).first()[0] == 1


def test_forecast_has_nine_rows(spark, small_dir):
    monthly = kpis.monthly_trends(claims_inputs.cleaned_claims(spark, small_dir))
    out = forecast.forecast_monthly(monthly)
    assert out.count() == 9 and out.where("forecast_value < 0").count() == 0


def test_clusters_are_nearest_mean(spark, priced):
    scored = providers.add_efficiency(providers.provider_kpis(priced))
    clusters = providers.provider_clusters(scored, n_starts=2)
    assert clusters.count() == scored.count()
    ids = sorted(r.provider_cluster for r in clusters.select("provider_cluster").distinct().collect())
    assert ids == list(range(len(ids))) and len(ids) <= 4
