"""Anomalies, forecasts, provider bands and clusters on small worked examples, with ties and NULLs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise.operators import anomalies, forecast, providers

CLAIM = "claim_id string, provider_id string, provider_name string, service_month date, billed_amount decimal(18,2), " \
    "allowed_amount decimal(18,2), paid_amount decimal(18,2), medicare_benchmark_amount decimal(18,2), denial_flag int, member_months int"
JANUARY = date(2024, 1, 1)


def claim(claim_id, billed, provider="P1", month=JANUARY, allowed=100, paid=80, bench=100, denied=0, members=10):
    amounts = [None if x is None else Decimal(x) for x in (billed, allowed, paid, bench)]
    return (claim_id, provider, f"Clinic {provider}", month, *amounts, denied, members)


@pytest.fixture(scope="module")
def billed(spark):
    """Forty claims of 100, one without an amount and two equal spikes of 1,000."""
    rows = [claim(f"C{i:02d}", 100) for i in range(40)]
    return spark.createDataFrame([*rows, claim("N", None), claim("S2", 1000), claim("S1", 1000)], CLAIM)


MEAN = (40 * 100 + 2 * 1000) / 42
DEVIATION = ((40 * (100 - MEAN) ** 2 + 2 * (1000 - MEAN) ** 2) / 42) ** 0.5
SPIKE = (1000 - MEAN) / DEVIATION


def test_billed_zscore(spark, billed):
    z = {r.claim_id: r.billed_zscore for r in anomalies.billed_zscore(billed).collect()}
    assert z["S1"] == z["S2"] == pytest.approx(SPIKE)
    assert z["C00"] == pytest.approx((100 - MEAN) / DEVIATION)
    assert z["N"] is None
    level = spark.createDataFrame([claim("A", 5), claim("B", 5)], CLAIM)
    assert [r.billed_zscore for r in anomalies.billed_zscore(level).collect()] == [0.0, 0.0]


def test_iqr_outliers_use_interpolated_quartiles(spark):
    claims = spark.createDataFrame([claim(str(x), x) for x in (10, 20, 30, 40, 100)] + [claim("none", None)], CLAIM)
    rows = {r.claim_id: r for r in anomalies.iqr_outliers(claims).collect()}
    assert (rows["10"].lower_fence, rows["10"].upper_fence) == (-10.0, 70.0)
    assert [k for k, r in rows.items() if r.iqr_outlier] == ["100"]


def test_anomalous_claims_take_the_largest_and_break_ties_by_id(billed):
    rows = anomalies.anomalous_claims(billed).collect()
    assert {r.entity_id for r in rows} == {"S1", "S2"}
    assert {r.severity for r in rows} == {"High" if SPIKE > 5 else "Medium"}
    assert rows[0].rationale == f"Claim billed amount z-score {SPIKE:.2f}."
    assert [r.entity_id for r in anomalies.anomalous_claims(billed, cap=1).collect()] == ["S1"]


def test_anomalous_providers(spark):
    schema = "provider_id string, denial_rate double, benchmark_variance_pct double, financial_risk string, " \
        "pmpm_contribution double, efficiency_score double"
    rows = [
        ("usual", 0.1, 0.1, "Low", 1.0, 0.2),
        ("edge", 0.1, 0.25, "Low", 1.0, 0.2),
        ("cheap", 0.1, -0.3, "Medium", 1234.5, 0.6),
        ("risky", 0.1, None, "High", None, 0.9),
    ]
    found = {r.entity_id: r for r in anomalies.anomalous_providers(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {"cheap", "risky"}
    assert found["cheap"].rationale == "Denial rate 10.0%, benchmark variance -30.0%, PMPM contribution $1,234.50."
    assert found["risky"].rationale == "Denial rate 10.0%, benchmark variance nan%, PMPM contribution $nan."
    assert (found["risky"].severity, found["risky"].metric_value) == ("High", 0.9)


@pytest.fixture(scope="module")
def monthly(spark):
    """Eleven even months and one of ten times the cost; PMPM is missing once."""
    rows = [(date(2024, m, 1), 100.0, 10, None if m == 3 else 5.0, 0.1, 20) for m in range(1, 12)]
    rows.append((date(2024, 12, 1), 1000.0, 10, 5.0, 0.1, 20))
    return spark.createDataFrame(
        rows, "service_month date, total_paid double, total_claims long, pmpm double, denial_rate double, member_months int"
    )


def test_monthly_trend_breaks(monthly):
    rows = anomalies.monthly_trend_breaks(monthly).collect()
    z = 11 / 11**0.5  # one of twelve values stands out
    assert [(r.entity_id, r.metric, r.metric_value, r.severity) for r in rows] == [("2024-12-01", "total_paid", 1000.0, "High")]
    assert rows[0].rationale == f"total_paid z-score {z:.2f}."


def test_anomaly_candidates(spark, billed):
    more = [claim("D1", 100, "denied", denied=1), claim("D2", 100, "denied"), claim("V", 100, "variance", allowed=130)]
    found = anomalies.anomaly_candidates(billed.union(spark.createDataFrame(more, CLAIM))).collect()
    by_type = {t: {r.entity_id for r in found if r.anomaly_type == t} for t in {r.anomaly_type for r in found}}
    assert by_type == {"High billed claim": {"S1", "S2"}, "Provider financial risk": {"denied", "variance"}}
    assert next(r.metric_value for r in found if r.entity_id == "variance") == pytest.approx(0.3)


def test_smoothing_and_forecast(spark):
    months = [(date(2024, m, 1), x, m, None) for m, x in enumerate([100.0, 200.0, 300.0], 1)]
    frame = spark.createDataFrame(months, "service_month date, total_paid double, total_claims long, pmpm double")
    levels = {r.metric: r for r in forecast.exp_smoothing(frame).collect()}
    level = 0.35 * 300 + 0.65 * (0.35 * 200 + 0.65 * 100)
    assert levels["total_paid"].smoothed_level == pytest.approx(level)
    assert levels["total_paid"].observations == 3 and "pmpm" not in levels
    rows = {(r.metric, r.forecast_month): r.forecast_value for r in forecast.forecast_monthly(frame).collect()}
    assert rows["total_paid", date(2024, 5, 1)] == pytest.approx(0.55 * level + 0.45 * 200 + 100 * 2)
    assert len(rows) == 6


def test_reimbursement_severity_bands(spark):
    rows = [(str(v), str(v), "South", v) for v in (None, 0.05, 0.1, -0.2, 0.35, 2.0)]
    frame = spark.createDataFrame(rows, "provider_id string, provider_name string, region string, benchmark_variance_pct double")
    found = [(r.reimbursement_deviation_score, r.reimbursement_deviation_severity) for r in providers.reimbursement_severity(frame).collect()]
    expected = [(0, "Normal"), (5, "Normal"), (10, "Moderate"), (20, "High"), (35, "Critical"), (100, "Critical")]
    assert [(pytest.approx(score), band) for score, band in expected] == found


def test_percent_rank_risk_with_ties(spark):
    rows = [(p, p, "South", x, x, x, x, x) for p, x in (("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0), ("e", 4.0), ("f", 5.0))]
    frame = spark.createDataFrame(
        rows,
        "provider_id string, provider_name string, region string, average_cost_per_claim double, denial_rate double, "
        "pmpm_contribution double, benchmark_variance_pct double, total_paid double",
    )
    found = {r.provider_id: (r.provider_risk_score, r.provider_risk_tier) for r in providers.provider_risk_percent_rank(frame).collect()}
    assert found == {"a": (0, "Low"), "b": (20, "Low"), "c": (20, "Low"), "d": (60, "High"), "e": (80, "Critical"), "f": (100, "Critical")}


def test_segments_skip_clusters_without_scores(spark):
    rows = [
        ("a", "a", "South", 0, 1.0, 0.1, None, 0.0),
        ("b", "b", "South", 1, 2.0, 0.1, 0.4, 0.1),
        ("c", "c", "South", 2, 9.0, 0.2, 0.9, 0.5),
        ("d", "d", "South", 3, 3.0, 0.9, 0.8, 0.2),
    ]
    frame = spark.createDataFrame(
        rows,
        "provider_id string, provider_name string, region string, provider_cluster int, total_paid double, denial_rate double, "
        "efficiency_score double, benchmark_variance_pct double",
    )
    found = {r.provider_id: r.provider_segment.split(" ")[0] for r in providers.provider_segments(frame).collect()}
    assert found == {"a": "Moderate-risk", "b": "Efficient", "c": "High-cost", "d": "Denial-risk"}


def test_clusters_settle_and_none_stays_empty(spark):
    rows = spark.createDataFrame([(float(x),) for x in (0, 1, 10, 11, 100)], "x double")
    settled = providers.settle_clusters(rows, [[5.0], [5.0], [1000.0]], ["x"])
    groups = settled.groupBy("_near.j").agg(F.array_sort(F.collect_list("x")).alias("x")).collect()
    assert sorted(r.x for r in groups) == [[0.0, 1.0], [10.0, 11.0], [100.0]]
    same = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert providers.settle_clusters(same, [[0.0], [5.0]], ["x"]).select("_near.j").distinct().count() == 1
