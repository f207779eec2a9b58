"""Claim cleaning, pricing and aggregates on small hand-built extracts, and against DuckDB reference SQL."""

from __future__ import annotations

import os
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from claimwise.functions import parse
from claimwise.operators import kpis, pricing
from claimwise.operators.cleaning import clean_claims
from claimwise.operators.sql import load, over_clean_claims
from claimwise.sources.claims import (
    CLAIMS_TEXT_SCHEMA,
    MissingColumnsError,
    fee_schedule_scan,
    normalize_header,
    provider_service_scan,
)

COLUMNS = [f.name for f in CLAIMS_TEXT_SCHEMA.fields]


def row(claim_id, member="MBR1", provider="PRV1", service="2024-01-15", billed="100.00", allowed="80.00",
        paid="70.00", denial="0", months="100", bench="90.00", source="claims_extract_202401_S00.csv", line=1,
        procedure="99213", category="Professional"):
    values = {
        "claim_id": claim_id, "member_id": member, "provider_id": provider, "provider_name": "Alpha Clinic",
        "service_date": service, "paid_date": "2024-02-01", "diagnosis_code": "I10", "procedure_code": procedure,
        "service_category": category, "billed_amount": billed, "allowed_amount": allowed, "paid_amount": paid,
        "member_responsibility": "10.00", "denial_flag": denial, "region": "South", "payer": "Commercial",
        "member_months": months, "medicare_benchmark_amount": bench, "source_file": source, "line_no": line,
    }
    return tuple(values[c] for c in COLUMNS)


@pytest.fixture()
def dirty(spark):
    rows = [
        row("CLM1"),
        # Redelivered later with a new paid amount: the first delivery wins.
        row("CLM1", paid="5.00", source="claims_extract_202402_S00.csv"),
        row("CLM2", billed=" $88.10 ", allowed="1,204.00", paid="N/A", denial="2"),
        row("CLM3", service="2024-02-30"),
        row("CLM4", member="   "),
        row("CLM5", billed="50", allowed="60", paid="70", denial="1", months=None),
        row("CLM6", billed="-5", allowed="nan", paid="-", months="-3", service=" 2024-03-09 "),
        row("CLM7", billed="120.5", allowed="100", paid="200", denial="x", line=7),
        row(None),
    ]
    return spark.createDataFrame(rows, CLAIMS_TEXT_SCHEMA)


def test_clean_claims_repairs_and_deduplicates(dirty):
    out = {r.claim_id: r for r in clean_claims(dirty).collect()}
    assert sorted(out) == ["CLM1", "CLM2", "CLM5", "CLM6", "CLM7"]
    assert out["CLM1"].paid_amount == Decimal("70.00")
    # '$88.10' and '1,204.00' are not plain decimals; denial '2' clips to 1.
    assert out["CLM2"].billed_amount == Decimal("0.00") and out["CLM2"].denial_flag == 1
    assert out["CLM2"].is_paid_claim == 0 and out["CLM2"].paid_amount == Decimal("0.00")
    # Denied: paid 0; allowed capped at billed; missing member months is 0.
    assert out["CLM5"].allowed_amount == Decimal("50.00") and out["CLM5"].paid_amount == Decimal("0.00")
    assert out["CLM5"].member_months == 0
    assert out["CLM6"].billed_amount == Decimal("0.00") and out["CLM6"].member_months == 0
    assert str(out["CLM6"].service_month) == "2024-03-01"
    assert out["CLM7"].paid_amount == Decimal("100.00") and out["CLM7"].denial_flag == 0
    assert all(r.claim_count == 1 for r in out.values())


def test_clean_claims_matches_reference_sql(spark, dirty, tmp_path):
    path = str(tmp_path / "claims_raw.parquet")
    dirty.write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW claims_raw AS SELECT * FROM read_parquet('{path}/*.parquet')")
    expected = sorted(con.execute(load("clean_claims")).fetchall())
    got = sorted(tuple(r) for r in clean_claims(spark.read.parquet(path)).collect())
    assert got == expected


def test_missing_column_raises(spark, dirty):
    with pytest.raises(MissingColumnsError):
        clean_claims(dirty.drop("payer"))


def test_claims_summary_reconciles_per_dimension(spark, dirty):
    summary = kpis.claims_summary(clean_claims(dirty))
    totals = {r.dimension: r.n for r in summary.groupBy("dimension").agg(F.sum("total_claims").alias("n")).collect()}
    assert set(totals.values()) == {5} and len(totals) == 7


def test_weighted_benchmarks_known_answer(spark):
    raw = spark.createDataFrame(
        [
            ("1234567890", "Alpha Clinic", "MD", "99213", "Office visit", "10", "150", "90", "70"),
            ("1234567890", "Alpha Clinic", "MD", "99213", "Office visit", "20", "180", "100", "80"),
            ("2222222222", "Beta Group", "va", "93000", "Electrocardiogram", "5", "75", "25", "20"),
            ("2222222222", "Beta Group", "VA", " 93000", "Electrocardiogram", "0", "75", "25", "20"),
        ],
        "Rndrng_NPI string, `Rndrng_Prvdr_Last_Org_Name` string, `Rndrng_Prvdr_State_Abrvtn` string, HCPCS_Cd string, "
        "HCPCS_Desc string, Tot_Srvcs string, Avg_Sbmtd_Chrg string, Avg_Mdcr_Alowd_Amt string, Avg_Mdcr_Pymt_Amt string",
    )
    scanned = provider_service_scan(raw)
    assert scanned.count() == 3
    bench = pricing.weighted_benchmarks(scanned)
    proc = {r.procedure_code: r for r in bench.where("benchmark_level = 'procedure_code'").collect()}
    assert round(proc["99213"].avg_medicare_allowed, 2) == 96.67
    states = {r.provider_state for r in bench.where("benchmark_level = 'provider_state'").collect()}
    assert states == {"MD", "VA"}


def test_enrich_variances_and_labels(spark, dirty):
    claims = clean_claims(dirty).where("claim_id in ('CLM1', 'CLM7')")
    claims = claims.withColumn("procedure_code", F.when(F.col("claim_id") == "CLM1", "99213").otherwise("00000"))
    claims = claims.withColumn("allowed_amount", F.lit(Decimal("110.00"))).withColumn("paid_amount", F.lit(Decimal("85.00")))
    fees = fee_schedule_scan(spark.createDataFrame([("99213", 75.0, 2024, None, None)],
                                                   "procedure_code string, benchmark_amount double, year int, locality string, state string"))
    bench = spark.createDataFrame(
        [("procedure_code", "99213", None, None, "Office visit", 1.0, 150.0, 90.0, 70.0, None, None)],
        "benchmark_level string, procedure_code string, provider_state string, service_category string, "
        "service_description string, number_of_services double, avg_submitted_charge double, "
        "avg_medicare_allowed double, avg_medicare_payment double, medicare_payment_to_charge_ratio double, "
        "allowed_to_charge_ratio double",
    )
    out = {r.claim_id: r for r in pricing.enrich_with_benchmarks(pricing.apply_fee_schedule(claims, fees), bench).collect()}
    assert out["CLM1"].cms_allowed_variance == 20.0 and out["CLM1"].cms_payment_variance == 15.0
    assert out["CLM1"].medicare_benchmark_amount == Decimal("90.00")
    assert out["CLM7"].benchmark_source == "simulated" and out["CLM7"].cms_benchmark_source == "simulated"


def test_header_normalization():
    assert normalize_header(" Avg Mdcr-Alowd ($) Amt ") == "avg_mdcr_alowd_amt"


def test_claims_summary_does_not_copy_claims_per_dimension(spark):
    row = "date'2024-01-01' service_month, 'P' provider_id, 'C' procedure_code, string(null) diagnosis_code, 'N' region, 'X' payer, 'V' service_category"
    money = ", ".join(f"decimal(5.25) {c}" for c in ("billed_amount", "allowed_amount", "paid_amount", "member_responsibility"))
    claims = spark.sql(f"SELECT {row}, {money}, 0 denial_flag, concat('M', id % 2) member_id FROM range(5)")
    summary = kpis.claims_summary(claims)
    assert "Expand" not in summary._jdf.queryExecution().executedPlan().toString()
    found = {r.dimension: (r.dimension_value, r.total_claims, r.unique_members, r.total_paid) for r in summary.collect()}
    assert found["diagnosis_code"] == (None, 5, 2, 25.0)
    assert found["service_month"] == ("2024-01-01", 5, 2, 25.0)
    assert len(found) == 7


def test_each_amount_is_parsed_once(spark, dirty):
    plan = clean_claims(dirty)._jdf.queryExecution().optimizedPlan().toString()
    for column in ("billed_amount", "allowed_amount", "paid_amount", "medicare_benchmark_amount"):
        assert len(re.findall(rf"regexp_\w+\({column}#", plan)) == 1


def test_amounts_of_digits_only_are_cast_as_the_pattern_finds_them(spark):
    # Made up for the test: each value alone, where the check for digits decides, against the pattern.
    texts = ["12.5", "7.", ".5", "", ".", "1.2.3", "1|2", "1e3", "-4", "+4", " 8 ", "8\n", "\x018", "٣", "0.005", "9" * 30, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(
        parse.repaired_amount("t", parse.only_digits(["t"])).alias("fast"), parse.repaired_amount("t").alias("searched")
    ).collect()
    assert [r.fast for r in found] == [r.searched for r in found]
    assert [float(r.fast) for r in found] == [12.5, 7, 0.5, 0, 0, 0, 0, 0, 0, 4, 8, 8, 0, 0, 0.01, 0, 0]
