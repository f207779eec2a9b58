"""Plan shape checks: claim jobs stay in the JVM and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from claimwise.operators import fhir_bronze, kpis, providers
from claimwise.operators.cleaning import clean_claims
from claimwise.plans import claims_tables, fhir_tables
from claimwise.sources.claims import CLAIMS_TEXT_SCHEMA
from claimwise.sources.fhir import bronze_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_claims", "monthly_trends", "claims_summary", "cost_drivers", "provider_risk_score", "scenario_provider_rollup"],
)
def test_claim_jobs_have_no_python_evaluation(spark, small_dir, name):
    plan = physical_plan(getattr(claims_tables, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_clean_claims_pushes_filters_and_prunes(spark, small_dir):
    plan = physical_plan(claims_tables.monthly_trends(spark, small_dir))
    assert "PushedFilters: [IsNotNull(claim_id), IsNotNull(member_id), IsNotNull(provider_id)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "diagnosis_code" not in scan and "payer" not in scan


def test_each_claim_is_sorted_and_moved_once(spark, small_dir):
    raw = spark.read.schema(CLAIMS_TEXT_SCHEMA).parquet(f"{small_dir}/claims_raw.parquet")
    clean = physical_plan(clean_claims(raw))
    assert "WindowGroupLimit" not in clean and clean.count("Sort [") == 1
    claims = spark.createDataFrame([], clean_claims(raw).schema)
    for totals in (kpis.monthly_trends, kpis.utilization_summary, kpis.high_utilization_segments, providers.provider_kpis):
        # Nothing is summed between the scan and the first exchange, the last one in the plan's text.
        assert "HashAggregate" not in physical_plan(totals(claims)).rsplit("Exchange", 1)[1], totals


def test_lines_are_searched_once_for_odd_amounts(spark, small_dir):
    raw = spark.read.schema(CLAIMS_TEXT_SCHEMA).parquet(f"{small_dir}/claims_raw.parquet")
    plan = physical_plan(clean_claims(raw))
    assert plan.count("RLIKE(") == 1 and "gettimestamp" not in plan, plan


def test_service_counts_read_only_the_claim_lines(spark, small_dir):
    plan = physical_plan(fhir_tables.service_costs(spark, small_dir).select("service_code", "service_count"))
    assert plan.count("FileScan parquet") == 1, plan


def test_texts_of_resources_are_sorted_once(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/fhir_files.parquet")
    plan = physical_plan(fhir_bronze.dedupe_resources(bronze_rows(files)))
    assert "WindowGroupLimit" not in plan and plan.count("Sort [") == 1


def test_population_checks_read_saved_costs(spark, small_dir):
    gold = fhir_tables._reconciled_gold(fhir_tables.silver_tables(spark, small_dir))
    for name in ("claim_cost_basis", "member_months"):
        assert "Aggregate" not in physical_plan(gold[name]), name
