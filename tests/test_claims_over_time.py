"""Completion, backtests, case mix and load audits on small hand-made claims with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from claimwise.operators import completion, forecast, load_audit
from claimwise.plans import runs
from claimwise.sources.claims import CLAIMS_TEXT_SCHEMA

CLAIMS = (
    "service_month date, paid_month date, provider_id string, service_category string, diagnosis_code string, "
    "payer string, paid_amount decimal(18,2), member_months bigint"
)


def month(number):
    return dt.date(2024, number, 1) if number else None


def claims(spark, rows):
    """Claims from (service month, paid month, provider, category, diagnosis, payer, paid, member months)."""
    return spark.createDataFrame([(month(r[0]), month(r[1]), *r[2:6], Decimal(r[6]), r[7]) for r in rows], CLAIMS)


def paid(spark, rows):
    return claims(spark, [(s, p, "P", "Lab", "A", "X", amount, 1) for s, p, amount in rows])


def test_completion_factors_chain_over_the_lags_a_month_has_yet_to_reach(spark):
    """No claims in March. Known triangle: January 100, 150, 150, 160, 160; February 40, 50, 50, 50; April 80, 80; May 30."""
    rows = [(1, 1, 100), (1, 2, 50), (1, 4, 10), (2, 2, 40), (2, 3, 10), (4, 4, 80), (5, 5, 30), (4, 6, 7), (5, 4, 999), (5, None, 999)]
    found = completion.claims_completion(completion.payments_by_lag(paid(spark, rows)))
    found = {r.service_month.month: r for r in found.collect()}
    first, second, third = 280 / 220, 200 / 200, 210 / 200
    assert {m: r.age_months for m, r in found.items()} == {1: 4, 2: 3, 4: 1, 5: 0}
    assert {m: r.known_paid for m, r in found.items()} == {1: 160, 2: 50, 4: 80, 5: 30}
    factors = {1: 1, 2: 1, 4: second * third, 5: first * second * third}
    assert {m: r.development_factor for m, r in found.items()} == pytest.approx(factors)
    assert found[5].estimated_paid == pytest.approx(30 * factors[5])
    assert found[4].eventual_paid == 87


def test_completion_without_payments(spark):
    unpaid = completion.payments_by_lag(paid(spark, [(1, 1, 0), (2, 2, 5)]))
    assert [r.development_factor for r in completion.claims_completion(unpaid).orderBy("service_month").collect()] == [1, 1]
    assert completion.claims_completion(unpaid.limit(0)).collect() == []


MONTHLY = "service_month date, total_paid double, total_claims bigint, pmpm double"


def test_backtest_repeats_the_forecast_of_each_past_month(spark):
    values = [(1, 10.0), (2, 20.0), (3, None), (4, 40.0), (6, 0.0), (7, 35.0), (8, 50.0), (9, 20.0), (10, 60.0)]
    rows = [(month(m), v, m, None) for m, v in values]
    monthly = spark.createDataFrame(rows, MONTHLY)
    found = {(r.metric, r.origin_month.month, r.forecast_month.month): r for r in forecast.forecast_backtest(monthly).collect()}
    for number in range(1, 11):
        until = forecast.forecast_monthly(monthly.where(f"month(service_month) <= {number}")).collect()
        for r in until:
            row = found.get((r.metric, number, r.forecast_month.month))
            if row:
                assert row.forecast_value == pytest.approx(r.forecast_value)
    paid_months = [m for m, v in values if v is not None]
    pairs = {("total_paid", a, b) for a in paid_months for b in paid_months if 0 < b - a <= 3}
    assert {key for key in found if key[0] == "total_paid"} == pairs
    assert not any(key[0] == "pmpm" for key in found)
    row = found["total_paid", 1, 2]
    assert (row.months_ahead, row.naive_value, row.actual_value, row.naive_error_pct) == (1, 10, 20, 0.5)
    assert found["total_paid", 4, 6].forecast_error_pct is None


def test_later_months_leave_earlier_forecasts_alone(spark):
    rows = [(month(m), float(m * m), m, 1.0 / m) for m in range(1, 10)]
    changed = rows[:6] + [(m, 1000.0, 5, 3.0) for m, *_ in rows[6:]]
    before, after = (forecast.forecast_backtest(spark.createDataFrame(x, MONTHLY)) for x in (rows, changed))
    columns = ["metric", "origin_month", "forecast_month", "forecast_value"]
    early = [{tuple(r) for r in x.where("month(forecast_month) <= 6").select(columns).collect()} for x in (before, after)]
    assert early[0] == early[1] and len(early[0]) == 3 * (3 + 3 + 3 + 2 + 1)


def delivered(claim, line, source="a.csv", **changes):
    """A made-up extract line; all amounts are valid unless changed."""
    values = dict.fromkeys(CLAIMS_TEXT_SCHEMA.names, "5") | {
        "claim_id": claim, "service_date": "2024-01-05", "source_file": source, "line_no": line
    }
    return tuple((values | changes)[c] for c in CLAIMS_TEXT_SCHEMA.names)


def test_every_delivered_line_has_one_outcome(spark, tmp_path):
    first = [
        delivered("c1", 1),
        delivered("c2", 2, paid_amount="N/A"),
        delivered(None, 3, service_date="never"),
        delivered("c1", 4, member_id=" "),
        delivered("c3", 5, service_date="2024-02-30", billed_amount=None),
        delivered("c3", 6, allowed_amount="-1", billed_amount="x"),
    ]
    second = [delivered("c1", 1, "b.csv", paid_amount="9"), delivered("c4", 2, "b.csv"), delivered("c1", 3, "b.csv")]
    for times in (1, 2):
        folder = str(tmp_path / str(times))
        rows = first * times + second
        spark.createDataFrame(rows, CLAIMS_TEXT_SCHEMA).write.parquet(os.path.join(folder, "claims_raw.parquet"))
        found = {r.source_file: list(r)[1:] for r in runs.claims_load_audit(spark, folder, folder).collect()}
        assert found == {"a.csv": [6 * times, 6 * times - 6, 2, 1, 0, 3, 2], "b.csv": [3, 0, 0, 0, 2, 1, 0]}
        for delivered_rows, repeated, *outcomes, _ in found.values():
            assert delivered_rows == repeated + sum(outcomes)
        refused = spark.read.parquet(os.path.join(folder, "quarantine"))
        lines = sorted((r.source_file, r.line_no, r.outcome, r.paid_amount) for r in refused.collect())
        assert lines == [
            ("a.csv", 3, "missing_key", "5"), ("a.csv", 4, "missing_key", "5"), ("a.csv", 5, "bad_service_date", "5"),
            ("b.csv", 1, "resubmitted", "9"), ("b.csv", 3, "resubmitted", "5"),
        ]
    assert load_audit.line_outcomes(spark.createDataFrame([], CLAIMS_TEXT_SCHEMA)).collect() == []
