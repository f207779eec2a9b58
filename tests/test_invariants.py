"""Invariants on the odd sample (nulls, repeated rows and keys) and on generated dirty extracts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwise.operators import fhir_bronze, kpis
from claimwise.operators.cleaning import clean_claims
from claimwise.plans import claims_inputs, fhir_tables
from claimwise.sources.claims import CLAIMS_TEXT_SCHEMA


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample next to the scale folders")
    return path


def assert_clean_invariants(clean):
    bad = clean.where(
        (F.col("paid_amount") > F.col("allowed_amount"))
        | (F.col("allowed_amount") > F.col("billed_amount"))
        | (F.col("paid_amount") < 0)
        | ~F.col("denial_flag").isin(0, 1)
        | ((F.col("denial_flag") == 1) & (F.col("paid_amount") != 0))
        | F.col("service_date").isNull()
        | (F.col("is_paid_claim") != 1 - F.col("denial_flag"))
    )
    assert bad.count() == 0
    assert clean.count() == clean.select("claim_id").distinct().count()


def test_odd_claims_keep_invariants(spark, odd_dir):
    clean = claims_inputs.cleaned_claims(spark, odd_dir)
    assert_clean_invariants(clean)
    totals = kpis.claims_summary(clean).groupBy("dimension").agg(F.sum("total_claims").alias("n")).collect()
    assert {r.n for r in totals} == {clean.count()}


def test_odd_bronze_keys_unique_and_dedupe_idempotent(spark, odd_dir):
    bronze = fhir_tables.bronze(spark, odd_dir)
    keyed = bronze.where(F.col("valid_resource") & F.col("resource_id").isNotNull())
    keys = ["source_system", "source_dataset", "resource_type", "resource_id"]
    assert keyed.count() == keyed.select(*keys).distinct().count()
    again = fhir_bronze.dedupe_resources(bronze)
    assert again.count() == bronze.count()
    assert bronze.select("file_path", "entry_index").distinct().count() == bronze.count()


AMOUNT_TEXT = st.one_of(
    st.none(),
    st.sampled_from(["", "N/A", "nan", "-", "$12.50", "1,204.00", " 7.5 ", "null", "1e3"]),
    st.decimals(min_value=-500, max_value=5000, places=2, allow_nan=False, allow_infinity=False).map(str),
)
DATE_TEXT = st.one_of(
    st.none(),
    st.sampled_from(["", "unknown", "2024-02-30", "13/45/2024", " 2024-03-09 "]),
    st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2025, 12, 31)).map(str),
)
ROW = st.tuples(
    st.sampled_from(["CLM1", "CLM2", "CLM3", None, " "]),
    st.sampled_from(["MBR1", "MBR2", None]),
    st.sampled_from(["PRV000001", "PRV2", None]),
    DATE_TEXT,
    AMOUNT_TEXT,
    AMOUNT_TEXT,
    AMOUNT_TEXT,
    st.sampled_from(["0", "1", "2", "", None, "x", "-1"]),
    st.integers(min_value=1, max_value=5),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_generated_extracts_keep_invariants(spark, rows):
    # Generated, made-up extract rows.
    names = [f.name for f in CLAIMS_TEXT_SCHEMA.fields]
    data = []
    for claim, member, provider, service, billed, allowed, paid, denial, line in rows:
        values = dict.fromkeys(names)
        values.update(
            claim_id=claim, member_id=member, provider_id=provider, service_date=service, billed_amount=billed,
            allowed_amount=allowed, paid_amount=paid, denial_flag=denial, source_file="claims_extract_202401_S00.csv",
            line_no=line, member_months="100",
        )
        data.append(tuple(values[n] for n in names))
    clean = clean_claims(spark.createDataFrame(data, CLAIMS_TEXT_SCHEMA))
    assert_clean_invariants(clean)
